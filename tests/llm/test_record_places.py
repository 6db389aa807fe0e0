"""Single records read through the offset index. All texts are made up."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import records

TEXTS = ["one", None, "two words", "", "a longer text " * 3000, "five"] * 60


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], records.BYTE_VOCABULARY)


def expected(tokenizer, text):
    ids = Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, records.END_ID], "<u4").tobytes()


def test_chosen_and_shuffled_records(spark, scratch_dir, tokenizer):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").repartition(3)
    places = records.record_places(records.write_records(docs, scratch_dir, tokenizer), "doc_id", "bigint")
    assert places.count() == len(TEXTS)
    few = {r.doc_id: bytes(r.ids) for r in records.read_places(places.where("doc_id in (4, 1, 352)")).collect()}
    assert few == {i: expected(tokenizer, TEXTS[i]) for i in (4, 1, 352)}

    shuffled = places.orderBy(F.xxhash64("doc_id"))
    order = [r.doc_id for r in shuffled.collect()]
    back = records.read_places(shuffled).collect()
    assert [r.doc_id for r in back] == order != sorted(order)
    by_text = {t: expected(tokenizer, t) for t in set(TEXTS)}
    assert all(bytes(r.ids) == by_text[TEXTS[r.doc_id]] and len(r.ids) == 4 * r.n_tokens for r in back)


def test_no_records(spark, scratch_dir, tokenizer):
    manifest = records.write_records(spark.createDataFrame([], "doc_id bigint, text string"), scratch_dir, tokenizer)
    places = records.record_places(manifest, "doc_id", "bigint")
    assert records.read_places(places).collect() == [] and places.columns == ["doc_id", "path", "offset", "n_tokens", "id_bytes"]
