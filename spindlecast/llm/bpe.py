"""Byte-pair encoding and decoding with a trained vocabulary.

Merges are applied with the segment trees in `merges`. Normalization and pre-tokenization are configured by the
vocabulary file and delegated to the tokenizers library so that its Unicode tables apply.
"""

import json
import os
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col
from tokenizers import Tokenizer

from spindlecast.llm.merges import SENTINEL_ID, Merges, remove_gaps
from spindlecast.llm.tasks import Columns, select_ids_and_texts, map_batches, map_texts
from spindlecast.llm.words import IdLists, WordEncoder, lengths_to_offsets

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x130))))
_PUNCTUATION = ".,;:!?#$%&*"
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]+)([{_PUNCTUATION}]*)")


class _PreTokenizer:
    """Split text into pre-tokens in the vocabulary's alphabet. Merges never cross pre-token boundaries."""

    def __init__(self, steps: Tokenizer):
        self._normalizer = steps.normalizer
        self._pre_tokenizer = steps.pre_tokenizer
        self.spelling = {
            ord(letter): "".join(self.split(letter)) for letter in _LATIN_LETTERS
        }
        # A word-based tokenizer drops whitespace and splits a plain word only between its letters and punctuation.
        letters = _LATIN_LETTERS.translate(self.spelling)
        probe = f"{_LATIN_LETTERS}{_PUNCTUATION} \t\n\v\f\r{_LATIN_LETTERS} "
        self.is_word_based = self.split(probe) == [letters, _PUNCTUATION, letters]

    def split(self, text: str) -> list[str]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        if self._pre_tokenizer is None:
            return [normalized]
        return [
            pre_token
            for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
        ]


class BytePairCodec:
    """BPE encoder and decoder loaded from a tokenizers JSON file. Defaults to the word BPE in `TOKENIZER_DIR`."""

    def __init__(self, path: str | None = None):
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text(encoding="utf-8")
        spec = json.loads(content)
        _check_supported(spec)
        vocab = spec["model"]["vocab"]
        word_suffix = spec["model"]["end_of_word_suffix"] or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._merges = Merges(ranks, [vocab[left + right] for left, right in pairs])

        # Map code points to ids for a pre-token's non-final and final symbols. The last entry covers all higher ones.
        max_code_point = max(
            ord(token[0])
            for token in vocab
            if len(token.removesuffix(word_suffix)) == 1
        )
        self._inner_ids, self._final_ids = (
            np.array(
                [
                    vocab.get(chr(cp) + suffix, SENTINEL_ID)
                    for cp in range(max_code_point + 2)
                ],
                np.int32,
            )
            for suffix in ("", word_suffix)
        )

        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_regex = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._special_pattern = re.compile(f"({special_regex or '(?!)'})")
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(i, "") for i in range(max(id_to_token) + 1)], pa.string()
        )

        tokenizer = Tokenizer.from_str(content)
        self._splitter = _PreTokenizer(tokenizer)
        self._decoder = tokenizer.decoder
        no_special_conflicts = not any(
            _PLAIN_WORD.match(token) or " " in token for token in self._special
        )
        self._by_word = self._splitter.is_word_based and no_special_conflicts
        self._words = WordEncoder(self._encode_each)

    @property
    def size(self) -> int:
        return len(self._tokens)

    def encode(self, texts: pa.Array) -> IdLists:
        """Encode each text as token ids. Special tokens in the text are recognized, but none are added."""
        return (
            self._words.encode(texts)
            if self._by_word
            else self._encode_each(texts.to_pylist())
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. If the vocabulary has no decoder, join the tokens with spaces."""
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        token_lists = pa.ListArray.from_arrays(
            offsets, self._tokens.take(id_lists.flatten())
        )
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [self._decoder.decode(tokens.as_py()) for tokens in token_lists],
            pa.string(),
        )

    def _encode_each(self, texts: Sequence[str]) -> IdLists:
        pre_tokens = []
        text_offsets = [0]
        special_ids = {}
        for text in texts:
            if self._by_word and (word_match := _PLAIN_WORD.fullmatch(text)):
                pre_tokens += (
                    word_match[1].translate(self._splitter.spelling),
                    word_match[2],
                )
            else:
                for part in self._special_pattern.split(text):
                    if part in self._special:
                        special_ids[len(pre_tokens)] = self._special[part]
                        pre_tokens.append(part[0])
                    else:
                        pre_tokens += self._splitter.split(part)
            text_offsets.append(len(pre_tokens))
        symbols = self._symbols(pre_tokens)
        symbols.ids[symbols.offsets[list(special_ids)]] = list(special_ids.values())
        merged = self._merges.apply(remove_gaps(symbols))
        return IdLists(merged.ids, merged.offsets[text_offsets])

    def _symbols(self, pre_tokens: Sequence[str]) -> IdLists:
        code_points = np.frombuffer(
            "".join(pre_tokens).encode("utf-32-le"), "<u4"
        ).clip(max=len(self._inner_ids) - 1)
        offsets = lengths_to_offsets(list(map(len, pre_tokens)))
        ids = self._inner_ids[code_points]
        final_indices = offsets[offsets > 0] - 1
        ids[final_indices] = self._final_ids[code_points[final_indices]]
        return IdLists(ids, offsets)


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    special_tokens = spec["added_tokens"]
    unsupported = [name for name in _UNSUPPORTED_OPTIONS if model.get(name)]
    unsupported += [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[name] for token in special_tokens)
    ]
    if model["type"] != "BPE" or unsupported:
        raise ValueError(
            f"only plain BPE vocabularies are supported, not {model['type']} with {unsupported}"
        )


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, with_decoded: bool = False
) -> DataFrame:
    """Tokenize `docs` (doc_id, text) into (doc_id, ids). With `with_decoded`, add the round-trip text as `decoded`.

    Null and empty texts produce no ids, and long texts are never truncated. Rows are encoded independently without a
    shuffle, so null and duplicate doc_ids are preserved. Other columns are ignored. Empty input produces empty output.
    """
    codec_bc = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        columns = {
            "doc_id": batch["doc_id"],
            "ids": codec_bc.value.encode(batch["text"]).to_arrow(),
        }
        return (
            columns | {"decoded": codec_bc.value.decode(columns["ids"])}
            if with_decoded
            else columns
        )

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_texts(select_ids_and_texts(docs), encode_batch, schema)


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode (doc_id, ids) into (doc_id, decoded). Treat null lists as empty and skip null or unknown token ids."""
    codec_bc = encoded_df.sparkSession.sparkContext.broadcast(codec)
    valid_ids = F.filter(
        coalesce("ids", array()), lambda token_id: token_id.between(0, codec.size - 1)
    )
    return map_batches(
        encoded_df.select(
            col("doc_id").cast("long"), valid_ids.cast("array<int>").alias("ids")
        ),
        lambda batch: {
            "doc_id": batch["doc_id"],
            "decoded": codec_bc.value.decode(batch["ids"]),
        },
        "doc_id long, decoded string",
    )
