import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from spindlecast.llm import bpe, packing, queries
from spindlecast.llm.__main__ import main as run_command
from spindlecast.sources.scratch import materialize
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.rows import collect_sorted_tuples


def collect_doc_ids(df) -> set[int]:
    return {doc_id for (doc_id,) in df.select("doc_id").collect()}


def test_pipeline_packs_documents_passing_all_three_filters(spark, tiny_folder):
    high_quality_ids = collect_doc_ids(
        queries.quality_verdicts(spark, tiny_folder).where("kept")
    )
    non_toxic_ids = collect_doc_ids(
        queries.toxicity_scores(spark, tiny_folder).where("NOT flagged")
    )
    docs = queries.read_table(spark, tiny_folder, "documents")
    deduplicated_ids = collect_doc_ids(
        corpus_pipeline.keep_one_per_group(
            spark, docs.where(docs.doc_id.isin(high_quality_ids & non_toxic_ids)), ""
        )
    )
    assert (
        collect_doc_ids(docs)
        > high_quality_ids
        > high_quality_ids & non_toxic_ids
        > deduplicated_ids
    )
    assert collect_doc_ids(corpus_pipeline.run(spark, tiny_folder)) == deduplicated_ids


def test_last_stage_outputs_all_tokens_with_checksums(spark):
    texts = [generate_text(1, 20), generate_text(2, 3000), ""]
    _, last_stage = corpus_pipeline.STAGES[-1]
    chunks = sorted(last_stage(spark, documents(spark, texts), "").collect())
    assert all(zlib.crc32(chunk.ids) == chunk.ids_crc32 for chunk in chunks)
    for doc_id, ids in enumerate(bpe.BytePairCodec().encode(pa.array(texts)).split()):
        token_bytes = b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc_id)
        assert token_bytes == ids.astype("<u4").tobytes() + packing.END_ID.to_bytes(
            4, "little"
        )


def test_interrupted_job_resumes_after_last_completed_stage(
    spark, tiny_folder, tmp_path, monkeypatch, capsys
):
    def interrupt(*_):
        raise InterruptedError

    args = ["--data", tiny_folder, "--out", str(tmp_path)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corpus_pipeline, "pack_with_ids", interrupt)
        corpus_pipeline.main(args)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, interrupt) for name, _ in corpus_pipeline.STAGES],
    )
    corpus_pipeline.main([*args, "--resume"])

    deduplicated_df, sequences_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("simhash_near_dedup", "sequences")
    )
    offsets_df = sequences_df.selectExpr(
        "sequence_id", "inline(arrays_zip(doc_ids, offsets))"
    )
    manifest_df = corpus_pipeline.pack(spark, deduplicated_df, tiny_folder)
    assert collect_sorted_tuples(
        offsets_df, *offsets_df.columns
    ) == collect_sorted_tuples(manifest_df, "sequence_id", "doc_id", "offset")
    assert f"sequences: {sequences_df.count()} rows" in capsys.readouterr().out
    with pytest.raises(InterruptedError):
        corpus_pipeline.main(args)


def test_cli_command_writes_operator_output(spark, tiny_folder, tmp_path):
    run_command(["extract-text", "--data", tiny_folder, "--out", str(tmp_path)])
    actual_df = spark.read.parquet(str(tmp_path))
    expected_df = queries.main_texts(spark, tiny_folder)
    assert collect_sorted_tuples(actual_df, "page_id", "text") == collect_sorted_tuples(
        expected_df, "page_id", "text"
    )


@pytest.mark.parametrize("n_rows", [0, 40])
def test_stages_handle_nulls_and_duplicates_and_preserve_schema(
    spark, tiny_folder, n_rows
):
    sample_df = queries.read_table(spark, tiny_folder, "documents").where(
        f"doc_id < {n_rows}"
    )
    with_nulls_df = sample_df.selectExpr(
        *(
            f"if(doc_id % 5 = {i}, NULL, {column}) AS {column}"
            for i, column in enumerate(sample_df.columns)
        )
    )
    docs = with_conflicting_columns(
        sample_df.union(with_nulls_df), "kept", "score", "fingerprint", "length", "doc"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, tiny_folder))
        assert filtered_df.dtypes == docs.dtypes
        docs = filtered_df
    assert docs.count() == len(collect_doc_ids(docs)) >= n_rows // 3
    chunks_df = corpus_pipeline.pack(spark, docs, tiny_folder)
    assert collect_sorted_tuples(
        chunks_df.where("start = 0"), "doc_id"
    ) == collect_sorted_tuples(docs, "doc_id")


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.url_verdicts])
def test_sql_only_operators_use_no_python_workers(
    spark, tiny_folder, monkeypatch, capsys, query
):
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    materialize(query(spark, tiny_folder))
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 2 and not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian", plans
    )
