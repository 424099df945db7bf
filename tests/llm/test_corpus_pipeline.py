"""Stages of the corpus pipeline on made-up documents, with ids that repeat or are missing."""

import random

import corpus_pipeline as pipeline
from fareflow.llm import mixing

SCHEMA = "doc_id long, text string, source string, n_chars long"


def text(seed, n=120):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(4000)}" for _ in range(n))


def run(stage, spark, folder, rows):
    """Sorted ids and texts that the stage leaves of rows read from files."""
    spark.createDataFrame([(i, t, s, len(t)) for i, t, s in rows], SCHEMA).repartition(3).write.parquet(f"{folder}/documents")
    left = stage(spark, spark.read.parquet(f"{folder}/documents"), str(folder))
    return sorted(((r.doc_id, r.text) for r in left.collect()), key=str)


def test_quality_judges_each_row_by_itself(spark, tmp_path):
    rows = [(1, text(1), "a"), (1, "too short", "a"), (None, "short too", "a"), (None, text(2), "a"), (3, text(3), None)]
    kept = [(1, text(1)), (None, text(2)), (3, text(3))]
    assert run(pipeline.reject_by_quality, spark, tmp_path, rows) == sorted(kept, key=str)


def test_near_copies_with_a_fifth_appended(spark, tmp_path):
    rows = [(1, text(1), "a"), (2, f"{text(1)} {text(2, 24)}", "a"), (3, text(3), "a")]
    assert run(pipeline.drop_near_copies, spark, tmp_path, rows) == [(1, text(1)), (3, text(3))]


def test_rows_delivered_twice_are_kept_once(spark, tmp_path):
    rows = [(1, text(1), "a"), (1, text(1), "a"), (1, text(2), "a"), (None, text(1), "a"), (None, text(3), "a")]
    kept = [(1, text(1)), (1, text(2)), (None, text(3))]
    assert run(pipeline.drop_near_copies, spark, tmp_path, rows) == sorted(kept, key=str)


def test_passages_are_cut_from_the_row_that_has_them(spark, tmp_path):
    rows = [(1, text(1), "a"), (2, f"{text(2)} {text(1)}", "a"), (2, text(3, 60), "a")]
    assert run(pipeline.cut_repeated_passages, spark, tmp_path, rows) == sorted([(1, text(1)), (2, text(2)), (2, text(3, 60))], key=str)


def test_mix_takes_each_row_for_itself(spark, tmp_path):
    rows = [(1, text(1), "a"), (1, text(1), "a"), (1, text(2, 50), "a"), (None, text(3), "a"), (5, text(4), "b")]
    got = run(pipeline.mix_sources, spark, tmp_path, rows)
    words = sum(len(t.split()) for _, t, _ in rows)
    assert sum(len(t.split()) for _, t in got) == round(mixing.TOTAL_SHARE * words)
    assert {(i, t) for i, t in got} >= {(i, t) for i, t, s in rows if s == "a"}
