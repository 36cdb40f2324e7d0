import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spindlecast.llm import tasks
from spindlecast.llm.words import IdLists, WordEncoder


def test_slices_cover_each_text_once_and_end_when_byte_limit_is_reached(monkeypatch):
    monkeypatch.setattr(tasks, "_SLICE_BYTES", 10)
    texts = pa.array(["x" * length for length in (0, 4, 6, 25, 0, 9, 9, 1, 0)])
    assert list(tasks.text_slices(texts)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 7),
        slice(7, 9),
    ]
    assert list(tasks.text_slices(texts[:0])) == []


@given(st.lists(st.text("ab é\n\t")), st.integers(0, 3))
@settings(deadline=None, derandomize=True)
def test_batch_encoding_matches_per_word_encoding(texts, offset):
    encoder = WordEncoder(
        lambda words: IdLists.of(list(map(ord, word)) for word in words)
    )
    expected = [list(map(ord, "".join(text.split()))) for text in texts[offset:]]
    for _ in range(2):
        assert (
            encoder.encode(pa.array(texts, pa.string())[offset:]).to_arrow().to_pylist()
            == expected
        )


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    docs = tasks.select_ids_and_texts(
        spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    )
    result_df = tasks.map_texts(
        docs, lambda batch: {"text": batch["text"].to_pylist()}, "text string"
    )
    assert result_df.collect() == [("a\N{REPLACEMENT CHARACTER}b",)]
