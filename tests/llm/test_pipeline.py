"""The corpus pipeline on a small table with added rows, and its language stage. The added texts are made up."""

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import language
from quarry.sources.tables import read_table
from tests.compare import data_dir

FOREIGN = [
    "Wczoraj wieczorem poszliśmy nad rzekę, żeby zobaczyć, jak łodzie wracają do portu. Było już ciemno, ale rybacy wciąż rozmawiali.",
    "Вчера вечером мы пошли к реке посмотреть, как лодки возвращаются в гавань. Было уже темно, но рыбаки всё ещё громко разговаривали.",
    "Dün akşam teknelerin limana dönüşünü görmek için nehre yürüdük. Hava çoktan kararmıştı ama balıkçılar ateşin başında gülüyorlardı.",
]
COPY, STRANGE = 10_000_000, 20_000_000


@pytest.fixture(scope="module")
def folder(spark):
    """The documents, a copy of each under a new id, texts in languages not learned, and texts without a letter."""
    path = f"{spark.conf.get('spark.checkpoint.dir')}/pipeline-tables"
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    copies = docs.withColumn("doc_id", F.col("doc_id") + COPY)
    strange = spark.createDataFrame([(STRANGE + i, t) for i, t in enumerate([*FOREIGN, None, "", "12 !?"])], "doc_id bigint, text string")
    whole = docs.unionByName(copies).unionByName(strange, allowMissingColumns=True)
    whole.write.parquet(f"{path}/documents.parquet")
    read_table(spark, data_dir("sf0.01"), "labels").write.parquet(f"{path}/labels.parquet")
    return path


def test_language_stage_drops_strange_texts_and_keeps_others(spark, folder):
    docs = read_table(spark, folder, "documents")
    kept = corpus_pipeline.identify_language(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    known = {r.doc_id for r in docs.where(f"doc_id < {STRANGE} and text rlike '[A-Za-z]'").select("doc_id").collect()}
    assert max(ids) < STRANGE and ids <= known and len(ids) >= 0.995 * len(known)


def test_pipeline_packs_one_of_each_group(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    ids = {p.doc_id for p in pieces}
    assert len(ids) > 300 and max(ids) < STRANGE
    assert not any(i + COPY in ids for i in ids)
    sequences, lengths = collections.defaultdict(list), collections.Counter()
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        lengths[p.doc_id] += p.length
    assert all(lengths[p.doc_id] == p.doc_tokens for p in pieces)
    for places in map(sorted, sequences.values()):
        ends = np.cumsum([n for _, n in places])
        assert [at for at, _ in places] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_features_of_very_long_texts():
    """A text longer than a block counts every n-gram once, also those across the edge of two blocks."""
    text = "".join(chr(97 + i * i % 23) for i in range(5000)) * 500
    data, plain = text.encode(), np.zeros((2, language.BUCKETS))
    for row, size in zip(plain, language.GRAM_BYTES):
        grams = collections.Counter(data[i : i + size] for i in range(len(data) - size + 1))
        for gram, n in grams.items():
            row[(int.from_bytes(gram, "little") * 2654435761 % 2**32) >> 21] += n
    plain = np.sqrt(plain.ravel())
    assert len(data) > 2 * language.BLOCK_BYTES
    assert np.allclose(language.features(text), plain / np.linalg.norm(plain), atol=1e-6)
