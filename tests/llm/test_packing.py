"""Packing: the same tokens as the full tokenizer, and sequences without gaps."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabquant.llm.packing import pack, token_pieces
from tabquant.llm.simhash import near_duplicates
from tabquant.llm.words import stored

FOLDER = os.environ.get("TOKENIZER_DIR")


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizers")
def test_pieces_and_sequences(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, " \n\n  it's 12 é\t x  "),
                                 (-4, "an <|endoftext|> <|endoftext|>inside<|endoftext|")], documents.schema)
    documents = documents.unionByName(odd)
    found = pack(stored(token_pieces(documents), "pieces")).collect()
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    ids = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in documents.collect()}
    sequences, lengths = defaultdict(list), defaultdict(int)
    for r in found:
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert (len(part), zlib.crc32(part.tobytes())) == (r.length, r.ids_crc32)
        lengths[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert lengths == {i: len(x) for i, x in ids.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


def test_near_duplicates_equal_brute_force(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    found = {r.doc_id: r for r in near_duplicates(documents).collect()}
    group = {i: i for i in found}
    for _ in range(len(found)):
        before = dict(group)
        for i in found:
            group[i] = min(group[j] for j in found if
                           ((found[i].fingerprint ^ found[j].fingerprint) & (1 << 64) - 1).bit_count() <= 2)
        if group == before:
            break
    assert {i: r.component_id for i, r in found.items()} == group
