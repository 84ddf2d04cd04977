import corpus_pipeline
from tests.llm.texts import replace_words, generate_text
from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score int, leaks int, kept int"
BENCHMARK_ITEM = generate_text(500, 30)


def write_tables(spark, data_dir, docs: list[tuple], items: list[tuple]) -> str:
    rows = [(*doc, doc[1] and len(doc[1]) or None, 1, 2, None) for doc in docs]
    create_df(spark, DOCS_SCHEMA, rows).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, "item_id bigint, text string", items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, data, root):
    clean_docs = [
        (i, generate_text(i, 80, lang), lang, f"site{i % 3}")
        for i, lang in enumerate(["north", "south"] * 10)
    ]
    clean_docs += [
        (None, generate_text(20, 80), "north", None),
        (21, generate_text(21, 50_000), None, "site0"),
    ]
    # The email address is synthetic.
    pii_doc = (22, f"{generate_text(22, 60)} kati@mail.example.org", "north", "site1")
    rejected_docs = [
        (30, None, "north", "site0"),
        (31, "", None, None),
        (32, "совсем другой язык", None, "site0"),
    ]
    duplicates = [
        (40, *clean_docs[0][1:]),
        (41, replace_words(clean_docs[1][1], [79]), "south", "site2"),
        clean_docs[2],
    ]
    contaminated_doc = (
        50,
        f"{generate_text(50, 60)} {replace_words(BENCHMARK_ITEM, [15])}",
        "north",
        "site0",
    )
    data_dir = write_tables(
        spark,
        data,
        [*clean_docs, pii_doc, *rejected_docs, *duplicates, contaminated_doc],
        [(1, BENCHMARK_ITEM)],
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows_by_stage = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, data_dir).write.parquet(f"{root}/{name}")
        docs_df = spark.read.parquet(f"{root}/{name}")
        rows_by_stage[name] = docs_df.collect()

    retained_ids = [*[doc[0] for doc in clean_docs], 22]
    for name, extra_ids in {
        "language_id": [2, 40, 41, 50],
        "near_dedup": [50],
        "decontamination": [],
        "pii": [],
    }.items():
        assert sorted(str(row.doc_id) for row in rows_by_stage[name]) == sorted(
            map(str, retained_ids + extra_ids)
        )
    texts = {row.doc_id: row.text for row in rows_by_stage["pii"]}
    assert texts == {doc[0]: doc[1] for doc in clean_docs} | {
        22: f"{generate_text(22, 60)} [EMAIL]"
    }
    assert all(row[4:] == (len(row.text), 1, 2, None) for row in rows_by_stage["pii"])
    assert {
        doc_id for block in rows_by_stage["source_mixing"] for doc_id in block.doc_ids
    } == set(retained_ids)
    mixed_text = " ".join(block.text for block in rows_by_stage["source_mixing"])
    assert set(mixed_text.split()) == set(" ".join(texts.values()).split())


def test_empty_tables_produce_no_blocks(spark, data):
    assert corpus_pipeline.run(spark, write_tables(spark, data, [], [])).count() == 0
