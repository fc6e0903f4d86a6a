"""Per-stage and end-to-end tests for the corpus pipeline."""

from pyspark.sql.functions import length

import corpus_pipeline
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    TextGenerator,
    make_documents_df,
    make_edge_case_rows,
)
from tourlake.llm.queries import read_table
from tourlake.llm.steps import stored
from tourlake.session import create_local_dataframe


def test_each_stage_removes_expected_content(spark, tmp_path):
    generator = TextGenerator(1)
    good_rows = [
        (doc_id, "\n".join(generator.text(40) for _ in range(3)))
        for doc_id in range(60)
    ]
    junk_rows = [
        (doc_id, "$$ ".join(generator.words(120))) for doc_id in range(100, 160)
    ]
    unique_line = generator.text(80)
    long_line = generator.text(3_000)
    benchmark_item = "\n".join(generator.text(count) for count in (5, 20, 5))
    injected_rows = [
        (200, f"{good_rows[0][1].partition('\n')[0]}\n{unique_line}"),
        (201, long_line),
        (202, f"ka {long_line} lo"),
        *(
            (doc_id, f"{generator.text(50)} {benchmark_item} {generator.text(50)}")
            for doc_id in (203, 204)
        ),
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in good_rows + junk_rows]
    n_chars = length("text").cast("long")
    tables = {
        "documents": make_documents_df(
            spark, good_rows + junk_rows + injected_rows
        ).withColumn("n_chars", n_chars),
        "labels": create_local_dataframe(spark, labels, "doc_id long, quality int"),
        "benchmark": create_local_dataframe(
            spark, [(1, benchmark_item)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    deduped = [*good_rows, (200, unique_line), injected_rows[1]]
    contaminated = [
        injected_rows[3],
        (204, "\n".join(injected_rows[4][1].split("\n")[::2])),
    ]
    expected = [
        good_rows + injected_rows,
        [*deduped, injected_rows[2], *contaminated],
        deduped + contaminated,
        deduped,
    ]
    docs = read_table(spark, str(tmp_path), "documents")
    for (_, stage), rows in zip(corpus_pipeline.STAGES, expected):
        docs = stored(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == tables["documents"].dtypes
        assert_rows_equal(
            docs,
            [(doc_id, text, *COLLIDING_COLUMNS, len(text)) for doc_id, text in rows],
        )
    packed_df = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), packed_df)


def test_each_stage_handles_edge_case_rows_and_empty_input(spark, samples):
    data_dir = str(samples / "sf0.001")
    rows = make_edge_case_rows()
    results = {
        name: stage(spark, make_documents_df(spark, rows), data_dir)
        for name, stage in corpus_pipeline.STAGES
    }
    assert all(row.text.strip() for row in results["quality_classifier"].collect())
    assert (
        results["line_dedup"].count()
        == results["benchmark_decontamination"].count()
        == len(rows)
    )
    assert results["simhash_near_dedup"].count() == len(rows) - 3
    assert results["packing"].filter("start = 0").count() == len(rows)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_documents_df(spark, []), data_dir).collect() == []
