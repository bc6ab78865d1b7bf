"""Test that file-backed documents are annotated without shuffling their text. All input is synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gearwatch.llm import notes
from gearwatch.llm.arc import convert_to_warc
from gearwatch.llm.near_duplicates import drop_near_duplicates
from gearwatch.llm.repeated_lines import LineDedupRule, drop_repeated_lines
from gearwatch.staging import stage
from tests.llm.corpus import generate_words, make_texts_df, with_clashing_columns
from tests.llm.test_archives import FILES_SCHEMA, HTTP_HEADER, record
from tests.llm.test_repeated_lines import FOOTER, reference_line_deduplication


def has_shuffle_or_join(df) -> bool:
    return bool(
        re.search("Exchange|Join", df._jdf.queryExecution().executedPlan().toString())
    )


@pytest.mark.parametrize(
    "source", ["files", "exploded files", "a folder closed to Arrow"]
)
def test_annotations_attach_to_matching_rows(spark, monkeypatch, source):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7000)
    df = stage(
        session.range(0, 300_000, 2, numPartitions=2).withColumn("_metadata", F.lit(1))
    )
    if source == "exploded files":
        df = df.selectExpr("explode(array(id, id + 1)) AS id")
    if source == "a folder closed to Arrow":
        monkeypatch.setattr(notes, "_can_open", lambda _: False)
    located_df = notes.with_row_locations(df.where("id % 10 != 0"), F.col("id"))
    annotations_df = located_df.where("id % 3 = 0").withColumn("note", F.array("id"))
    annotated_df = notes.with_annotations(located_df, annotations_df, ["id"])
    counts_df = annotated_df.selectExpr(
        "count_if(note <=> IF(id % 3 = 0, array(id), NULL))", "count(*)"
    )
    assert counts_df.first() == (located_df.count(),) * 2 and has_shuffle_or_join(
        annotated_df
    ) == (source != "files")


def test_deduplicating_staged_documents_does_not_shuffle_text(cramped):
    rng = random.Random(1)
    rows = [
        (i, " ".join(generate_words(rng, 40)) + f"\n{FOOTER}" * (i % 2))
        for i in range(30)
    ]
    rows += [(30, rows[4][1]), (31, None), (None, FOOTER)]
    docs_df = stage(with_clashing_columns(make_texts_df(cramped, rows)).repartition(3))
    for result_df, expected in [
        (
            drop_repeated_lines(docs_df),
            reference_line_deduplication(rows, LineDedupRule()),
        ),
        (drop_near_duplicates(docs_df), rows[:30] + rows[31:]),
    ]:
        assert not has_shuffle_or_join(result_df) and result_df.dtypes == docs_df.dtypes
        assert Counter(row[:2] for row in result_df.collect()) == Counter(expected)


def test_warc_conversion_does_not_shuffle_archives(cramped, tmp_path, monkeypatch):
    original_write = DataFrameWriter.text
    written_dfs = {}

    def spy_write(writer, path, *args, **kwargs):
        written_dfs[path] = writer._df
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "text", spy_write)
    files = [
        (f"{n}.arc", record(1, "http://a.example/", HTTP_HEADER + b"abc"))
        for n in range(3)
    ]
    convert_to_warc(
        cramped.createDataFrame(files, FILES_SCHEMA), str(tmp_path / "warc")
    )
    assert not has_shuffle_or_join(written_dfs[str(tmp_path / "warc")])
