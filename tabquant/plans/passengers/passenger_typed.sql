-- Trimmed text cast to types; empty, 'NA' or unparsable values become NULL.
SELECT TRY_CAST(trim(passenger_id) AS BIGINT) AS passenger_id,
       TRY_CAST(trim(survived) AS INTEGER) AS survived,
       TRY_CAST(trim(pclass) AS INTEGER) AS pclass,
       name,
       lower(CASE WHEN trim(sex) IN ('', 'NA') THEN NULL ELSE trim(sex) END) AS sex,
       TRY_CAST(trim(age) AS DOUBLE) AS age,
       TRY_CAST(trim(sib_sp) AS INTEGER) AS sib_sp,
       TRY_CAST(trim(parch) AS INTEGER) AS parch,
       ticket,
       TRY_CAST(trim(fare) AS DOUBLE) AS fare,
       CASE WHEN trim(cabin) IN ('', 'NA') THEN NULL ELSE trim(cabin) END AS cabin,
       CASE WHEN trim(embarked) IN ('', 'NA') THEN NULL ELSE trim(embarked) END AS embarked
FROM passengers
