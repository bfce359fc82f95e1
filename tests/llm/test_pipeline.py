"""The five stages together, and what holds for all queries."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from feedgauge.llm import queries
from feedgauge.workspace import materialize
from tests.llm.corpus import sample_rows
from tests.tables import get_sample_dir

TABLES = ("documents", "labels", "pages", "embeddings")


def test_each_stage_acts_on_what_the_one_before_kept(spark):
    folder = get_sample_dir("sf0.01")
    quality = dict(sample_rows("sf0.01", "labels", "doc_id", "quality"))
    good = [
        row
        for row in sample_rows("sf0.01", "documents", "doc_id", "text", "lang")
        if quality.get(row[0]) == 1
    ]
    source, host = [
        text for _, text, lang in good if lang == "en" and len(text.split()) > 400
    ][:2]
    passage = " ".join(source.split()[100:170])
    own_words = " ".join(host.split()[::-1])
    # Planted for the test: a copy, and a new text that quotes a passage.
    planted = [
        (5000, source, "en", "test", 0),
        (5001, f"{own_words}\n{passage}", "en", "test", 0),
    ]
    docs = queries.read_table(spark, folder, "documents")
    docs, results = docs.union(spark.createDataFrame(planted, docs.schema)), []

    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, materialize(stage(spark, docs, folder))
        assert docs.dtypes == before.dtypes
        results.append({row.doc_id: row for row in docs.collect()})
        assert len(results[-1]) == docs.count()
    accepted, distinct, shortened, mixed = results
    assert mixed.keys() < shortened.keys() <= distinct.keys() < accepted.keys()
    assert (
        np.mean([(doc_id in accepted) == label for doc_id, label in quality.items()])
        > 0.99
    )
    assert 5000 in accepted and 5000 not in distinct
    assert (shortened[5001].text, shortened[5001].n_chars) == (
        own_words,
        len(own_words),
    )

    words = [(row.lang, len(row.text.split())) for row in mixed.values()]
    english = sum(count for lang, count in words if lang == "en") / sum(
        count for _, count in words
    )
    assert english == pytest.approx(queries.LANGUAGE_WEIGHTS["en"], abs=0.04)
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    } == mixed.keys()


def test_the_pipeline_runs_on_nulls_in_every_column(spark, tmp_path):
    for name in ("documents", "labels"):
        table = pq.read_table(f"{get_sample_dir('sf0.001')}/{name}.parquet")
        rows = table.to_pylist()
        holes = [
            {**row, column: None} for row, column in zip(rows, table.column_names * 3)
        ]
        pq.write_table(
            pa.Table.from_pylist(holes + rows[10:] + rows[-9:], table.schema),
            tmp_path / f"{name}.parquet",
        )
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(pieces) > 50 and all(len(row.ids) == 4 * row.length for row in pieces)


@pytest.mark.parametrize(
    "query",
    [
        queries.domain_mixing_rates,
        queries.url_verdicts,
        queries.page_main_texts,
        queries.embedding_neighbours,
        queries.simhash_components,
        queries.repeated_passage_cuts,
        queries.packed_pieces,
        queries.language_predictions,
        queries.quality_scores,
        corpus_pipeline.run,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_tables_give_no_rows(spark, tmp_path, query):
    for name in TABLES:
        schema = pq.read_schema(f"{get_sample_dir('sf0.001')}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query",
    [queries.domain_mixing_rates, queries.url_verdicts],
    ids=lambda query: query.__name__,
)
def test_mixing_and_url_rules_run_no_python_and_no_cross_join(
    spark, monkeypatch, query
):
    frames, write = [], DataFrameWriter.parquet

    def recorded(writer: DataFrameWriter, path: str) -> None:
        frames.append(writer._df)
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    frames.append(query(spark, get_sample_dir("sf0.001")))
    plans = [frame._jdf.queryExecution().sparkPlan().toString() for frame in frames]
    assert len(plans) > 2 and not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
