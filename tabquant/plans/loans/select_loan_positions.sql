-- Columns 3-12, 15, 17-22, 22 again, 38 and 43-47, named by position.
SELECT population AS V3, minority_population AS V4, agency_code AS V5,
       tract_to_msamd_income AS V6, number_of_owner_occupied_units AS V7,
       hud_median_family_income AS V8, number_of_1_to_4_family_units AS V9, msamd AS V10,
       state_code AS V11, county_code AS V12, applicant_income_000s AS V15,
       property_type_name AS V17, purchaser_type_name AS V18, loan_type_name AS V19,
       loan_purpose_name AS V20, owner_occupancy_name AS V21, preapproval_name AS V22,
       preapproval_name AS V22_1, applicant_sex_name AS V38, state_abbr AS V43,
       applicant_ethnicity_name AS V44, county_name AS V45, msamd_name AS V46,
       respondent_name AS V47
FROM loan_records
