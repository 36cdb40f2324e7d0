"""Score documents by Moore-Lewis cross-entropy difference.

One n-gram model is trained on the target documents and a background model on all documents. Both use the same
vocabulary, order and smoothing, so the difference in a token's loss reflects only which corpus it is more typical of.

N-gram counts grow with the corpus, so they are never collected to the driver. Each block of documents pre-aggregates
its counts and shuffles them to hash shards, which sum them and return the totals to the block. A frequent n-gram is
therefore shuffled once per block, and n-gram frequency does not skew the shards. The vocabulary also grows with the
corpus and is built first in the same way: blocks send their distinct tokens to shards, which assign global ids.
"""

import math
from collections.abc import Callable
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from spindlecast import settings
from spindlecast.llm import varints
from spindlecast.llm.tasks import Columns, map_partitions, map_texts, sanitize_text
from spindlecast.llm.words import lengths_to_offsets
from spindlecast.sources.scratch import materialize, temporary_tables

# A token is a run of letters and digits, or a run of any other characters except ASCII whitespace.
_LETTER_OR_DIGIT = regex.compile(r"[\p{L}\p{M}\p{N}]")
_WHITE_SPACE = b"\t\n\v\f\r "

# Out-of-vocabulary words are common in any text, but unknown symbols are informative, so they get separate ids.
_END = 1
_UNKNOWN_WORD = 2
_UNKNOWN_MARKS = 3
_FIRST_WORD = 4

_MAX_NGRAM_ORDER = 3

_TOKENS_PER_SHARD = 1_000_000
_NGRAMS_PER_SHARD = 4_000_000
_BLOCK_SCHEMA = (
    "doc_ids array<long>, in_target array<boolean>, n_tokens long, tokens binary"
)
_SCORE_SCHEMA = "doc_id long, n_tokens long, target_loss double, background_loss double, score double"


def cross_entropy_difference(
    docs: DataFrame,
    target_col: str = "in_target",
    order: int = 2,
    interpolation: float = 0.5,
    min_count: int = 2,
) -> DataFrame:
    """Return doc_id, n_tokens, mean losses and score for each row of `docs` (doc_id, text, boolean `target_col`).

    `target_loss` and `background_loss` are in bits per token, including an end-of-text token. `score` is target loss
    minus background loss, so lower means more similar to the target. Each order is interpolated with the lower orders
    using weight `interpolation`, and unigrams use add-one smoothing. Each occurrence is excluded from its own
    probability (leave-one-out), so being in the target gives a document almost no advantage. The vocabulary contains
    every lowercased token that occurs at least `min_count` times in the target, regardless of the target's size.

    Nulls in `target_col` are treated as false. Null and empty texts contain only the end-of-text token, and null and
    duplicate ids pass through. Texts are neither truncated nor deduplicated. With no target documents, the target
    model is uniform. Other columns are ignored, and empty input returns an empty result.
    """
    if not 1 <= order <= _MAX_NGRAM_ORDER or not 0 <= interpolation < 1:
        raise ValueError(
            f"the order must be from 1 to {_MAX_NGRAM_ORDER}, and the interpolation from 0 to below 1"
        )
    is_target = coalesce(col(target_col).cast("boolean"), lit(False)).alias("in_target")
    input_df = docs.select(col("doc_id").cast("long"), sanitize_text(), is_target)
    blocks = _encode_blocks(input_df, min_count)
    stats = blocks.selectExpr(
        "sum(n_tokens)", "sum(n_words)", "max(highest_id)"
    ).first()
    n_tokens, n_words, max_id = (value or 0 for value in stats)
    n_shards = _n_shards(blocks, order * n_tokens / _NGRAMS_PER_SHARD)
    models = _MatchedModels(
        _FIRST_WORD + n_words, max_id + 1, order, interpolation, n_shards
    )

    totals_schema = "block long, shard long, target binary, background binary"
    counts = _map_blocks(
        blocks.drop("doc_ids"),
        models.count,
        f"{totals_schema}, heads binary, tails binary",
    )
    totals = counts.groupBy("shard").applyInArrow(_sum_ngram_counts, totals_schema)
    by_block = blocks.groupBy("block").cogroup(totals.groupBy("block"))
    return by_block.applyInArrow(
        lambda block, block_totals: models.score(block, block_totals), _SCORE_SCHEMA
    )


def _n_shards(blocks: DataFrame, min_shards: float) -> int:
    return max(
        settings.get_shuffle_partitions(blocks.sparkSession), math.ceil(min_shards)
    )


def _map_blocks(
    blocks: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    return map_partitions(
        blocks,
        lambda batches: (
            func(batch[i : i + 1]) for batch in batches for i in range(len(batch))
        ),
        schema,
    )


def _encode_blocks(docs: DataFrame, min_count: int) -> DataFrame:
    """Encode documents as `_END`-terminated token ids and materialize one row per block of a few megabytes of text.

    The sum of `n_words` over all blocks is the vocabulary size.
    """
    # Materialize the result in the caller's context so that it outlives the temporary tables.
    caller_context = copy_context()
    with temporary_tables():
        local_blocks = map_texts(
            docs,
            _encode_local_block,
            f"{_BLOCK_SCHEMA}, n_spellings long, spellings binary, target binary",
        )
        local_blocks = materialize(
            local_blocks.withColumn("block", monotonically_increasing_id())
        )
        n_shards = _n_shards(
            local_blocks,
            (local_blocks.selectExpr("sum(n_spellings)").first()[0] or 0)
            / _TOKENS_PER_SHARD,
        )
        sharded_vocab = _map_blocks(
            local_blocks.select("block", "spellings", "target"),
            partial(_shard_vocabulary, n_shards),
            "block long, shard long, numbers binary, spellings string, target binary",
        )
        id_mappings = sharded_vocab.groupBy("shard").applyInArrow(
            lambda vocab_shard: _assign_ids(vocab_shard, n_shards, min_count),
            "block long, numbers binary, ids binary, n_words long",
        )
        by_block = (
            local_blocks.drop("spellings", "target")
            .groupBy("block")
            .cogroup(id_mappings.groupBy("block"))
        )
        blocks = by_block.applyInArrow(
            _remap_token_ids,
            f"block long, {_BLOCK_SCHEMA}, n_words long, highest_id long",
        )
        return caller_context.run(materialize, blocks)


def _split_tokens(texts: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Tokenize `texts` and return a flat array of lowercased tokens with each text's offset into it."""
    lowered = [f"{text.lower()} " for text in texts.to_pylist()]
    joined = "".join(lowered)
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    text_bytes = np.frombuffer(joined.encode(), np.uint8)
    # Character classes: 0 for whitespace, 1 for letters and digits, 2 for everything else.
    class_lookup = np.zeros(code_points.max() + 1, np.int8)
    unique_points = pd.unique(code_points)
    class_lookup[unique_points] = [
        1 if _LETTER_OR_DIGIT.match(chr(point)) else 2 for point in unique_points
    ]
    class_lookup[list(_WHITE_SPACE)] = 0
    char_classes = class_lookup[code_points]
    starts = np.flatnonzero(
        (char_classes != 0) & (char_classes != np.roll(char_classes, 1))
    )
    byte_offsets = np.flatnonzero(text_bytes & 0xC0 != 0x80)
    buffers = [
        None,
        pa.py_buffer(np.append(byte_offsets[starts], len(text_bytes))),
        pa.py_buffer(text_bytes),
    ]
    tokens = pc.ascii_rtrim_whitespace(
        pa.Array.from_buffers(pa.large_string(), len(starts), buffers)
    )
    return tokens, np.searchsorted(starts, lengths_to_offsets(list(map(len, lowered))))


def _encode_local_block(batch: pa.RecordBatch) -> Columns:
    """Dictionary-encode a batch as one block with local token ids, its vocabulary and its target token counts."""
    raw_tokens, offsets = _split_tokens(batch["text"])
    encoded = raw_tokens.dictionary_encode()
    local_ids = encoded.indices.to_numpy()
    vocab = encoded.dictionary.cast(pa.binary())
    in_target = np.repeat(
        batch["in_target"].to_numpy(zero_copy_only=False), np.diff(offsets)
    )
    target_counts = np.bincount(local_ids[in_target], minlength=len(vocab))
    tokens = np.insert(_FIRST_WORD + local_ids, offsets[1:], _END)
    return {
        "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
        "in_target": pa.ListArray.from_arrays([0, len(batch)], batch["in_target"]),
        "n_tokens": [len(tokens)],
        "tokens": [_compress_tokens(tokens)],
        "n_spellings": [len(vocab)],
        "spellings": pc.binary_join(
            pa.ListArray.from_arrays([0, len(vocab)], vocab), b" "
        ),
        "target": varints.pack(target_counts, lengths_to_offsets([len(target_counts)])),
    }


def _compress_tokens(tokens: np.ndarray) -> bytes:
    # Byte-shuffle the ids: their high bytes are mostly zero and compress best when contiguous.
    return pa.compress(
        tokens.view(np.uint8).reshape(-1, tokens.itemsize).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _decompress_tokens(block: pa.RecordBatch | pa.Table) -> np.ndarray:
    decompressed = pa.decompress(
        block["tokens"][0].as_buffer(), 4 * block["n_tokens"][0].as_py(), "zstd"
    )
    return (
        np.frombuffer(decompressed, np.uint8)
        .reshape(4, -1)
        .T.copy()
        .view(np.int32)
        .ravel()
    )


def _partition_by_shard(
    keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash-partition `keys` and return the stable sort indices by shard, the non-empty shards and their offsets."""
    shard_ids = (pd.util.hash_array(keys, categorize=False) % n_shards).astype(
        np.min_scalar_type(n_shards)
    )
    sizes = np.bincount(shard_ids)
    shards = np.flatnonzero(sizes)
    return (
        np.argsort(shard_ids, kind="stable"),
        shards,
        lengths_to_offsets(sizes[shards]),
    )


def _shard_vocabulary(n_shards: int, draft: pa.RecordBatch) -> Columns:
    vocab = np.array(draft["spellings"][0].as_py().split(), object)
    sort_order, shards, offsets = _partition_by_shard(vocab, n_shards)
    tokens_by_shard = pa.ListArray.from_arrays(
        offsets, pa.array(vocab[sort_order], pa.string())
    )
    return {
        "block": pa.repeat(draft["block"][0], len(shards)),
        "shard": shards,
        "numbers": varints.pack_ascending(_FIRST_WORD + sort_order, offsets),
        "spellings": pc.binary_join(tokens_by_shard, " "),
        "target": varints.pack(varints.unpack(draft["target"])[0][sort_order], offsets),
    }


def _assign_ids(vocab_shard: pa.Table, n_shards: int, min_count: int) -> pa.Table:
    """Return the global ids for each block's tokens in this shard. The ids do not depend on input row order."""
    encoded = (
        pc.split_pattern(vocab_shard["spellings"].cast(pa.large_string()), " ")
        .combine_chunks()
        .flatten()
    )
    encoded = encoded.dictionary_encode()
    token_indices, (counts, offsets) = encoded.indices.to_numpy(), varints.unpack(
        vocab_shard["target"]
    )
    tokens = pa.table(
        {"count": np.bincount(token_indices, counts), "token": encoded.dictionary}
    )
    first_chars = pc.utf8_slice_codeunits(encoded.dictionary, 0, 1).dictionary_encode()
    oov_ids = [
        _UNKNOWN_WORD if char.isalnum() else _UNKNOWN_MARKS
        for char in first_chars.dictionary.to_pylist()
    ]
    ids = np.array(oov_ids, np.int64)[first_chars.indices.to_numpy()]

    # Ids are interleaved across shards, and each shard assigns its smallest ids to its most frequent tokens.
    in_vocab = np.flatnonzero(tokens["count"].to_numpy() >= max(min_count, 1))
    ranked = in_vocab[
        pc.sort_indices(
            tokens.take(in_vocab), [("count", "descending"), ("token", "ascending")]
        ).to_numpy()
    ]
    ids[ranked] = (
        _FIRST_WORD
        + vocab_shard["shard"][0].as_py()
        + n_shards * np.arange(len(in_vocab))
    )
    block_ids = vocab_shard["block"].to_numpy()
    id_cols = {
        "ids": varints.pack(ids[token_indices], offsets),
        "n_words": len(in_vocab) * (block_ids == block_ids.min()),
    }
    return pa.table({"block": block_ids, "numbers": vocab_shard["numbers"]} | id_cols)


def _remap_token_ids(draft: pa.Table, answers: pa.Table) -> pa.Table:
    global_ids = np.full(_FIRST_WORD + draft["n_spellings"][0].as_py(), _END)
    global_ids[varints.unpack_ascending(answers["numbers"])[0]] = varints.unpack(
        answers["ids"]
    )[0]
    # Cast with Arrow, which raises on int32 overflow, whereas NumPy would silently wrap around.
    tokens = pa.array(global_ids).cast(pa.int32()).to_numpy()[_decompress_tokens(draft)]
    passthrough = {
        name: draft[name] for name in ("block", "doc_ids", "in_target", "n_tokens")
    }
    n_words = sum(answers["n_words"].to_pylist())
    return pa.table(
        passthrough
        | {
            "tokens": [_compress_tokens(tokens)],
            "n_words": [n_words],
            "highest_id": [global_ids.max()],
        }
    )


def _sum_ngram_counts(counts: pa.Table) -> pa.Table:
    """Sum n-gram counts across all blocks and return the totals for each block's n-grams in their original order."""
    tails, offsets = varints.unpack_ascending(counts["tails"])
    ngram_ids, _ = pd.factorize(tails)
    if (heads := varints.unpack(counts["heads"])[0]).any():
        ngram_ids, _ = pd.factorize(heads * len(ngram_ids) + ngram_ids)
    totals = {}
    for model in ("target", "background"):
        sums = np.bincount(ngram_ids, varints.unpack(counts[model])[0])
        totals[model] = varints.pack(sums.astype(np.int64)[ngram_ids], offsets)
    return pa.table({"block": counts["block"], "shard": counts["shard"]} | totals)


@dataclass(frozen=True)
class _BlockIndex:
    """A block's distinct n-grams, sorted by shard. `which[k, i]` is the index of the k-gram ending at token i.

    An n-gram's tail packs its last two token ids into one integer. Its head is the preceding id, or 0 if there is none.
    """

    heads: np.ndarray
    tails: np.ndarray
    shards: np.ndarray
    offsets: np.ndarray
    which: np.ndarray
    doc_starts: np.ndarray
    doc_lengths: np.ndarray
    in_target: np.ndarray


@dataclass(frozen=True)
class _MatchedModels:
    n_ids: int
    radix: int
    order: int
    interpolation: float
    n_shards: int

    def count(self, block: pa.RecordBatch) -> Columns:
        index = self._index(block)
        columns = {
            "heads": index.heads,
            "target": np.bincount(
                index.which[:, index.in_target].ravel(), minlength=len(index.tails)
            ),
            "background": np.bincount(index.which.ravel()),
        }
        by_shard = {
            name: varints.pack(values, index.offsets)
            for name, values in columns.items()
        }
        by_shard["tails"] = varints.pack_ascending(index.tails, index.offsets)
        return {
            "block": pa.repeat(block["block"][0], len(index.shards)),
            "shard": index.shards,
        } | by_shard

    def score(self, block: pa.Table, totals: pa.Table) -> pa.Table:
        index, totals = self._index(block), totals.sort_by("shard")
        target_counts, background_counts = (
            varints.unpack(totals[name])[0] for name in ("target", "background")
        )
        losses = {
            "target_loss": self._token_losses(index, target_counts, index.in_target),
            "background_loss": self._token_losses(index, background_counts, 1),
        }
        losses["score"] = losses["target_loss"] - losses["background_loss"]
        means = {
            name: np.add.reduceat(bits, index.doc_starts) / index.doc_lengths
            for name, bits in losses.items()
        }
        return pa.table(
            {"doc_id": block["doc_ids"][0].values, "n_tokens": index.doc_lengths - 1}
            | means
        )

    def _token_losses(
        self, index: _BlockIndex, totals: np.ndarray, held_out_count: np.ndarray | int
    ) -> np.ndarray:
        counts = totals.astype(np.float64)[index.which] - held_out_count
        probability = (counts[1] + 1) / (counts[0] + self.n_ids - 1)
        for n in range(2, self.order + 1):
            # The context is the (n-1)-gram ending at the previous token. At a document start, use the `_END` count.
            context_ids = np.roll(index.which[n - 1], 1)
            context_ids[index.doc_starts] = index.which[1, -1]
            context_counts = totals.astype(np.float64)[context_ids] - held_out_count
            estimate = np.divide(
                counts[n],
                context_counts,
                out=probability.copy(),
                where=context_counts > 0,
            )
            probability += self.interpolation * (estimate - probability)
        return -np.log2(probability)

    def _index(self, block: pa.RecordBatch | pa.Table) -> _BlockIndex:
        tokens = _decompress_tokens(block)
        # `_END` also serves as start-of-text padding, and tail 0 (the empty n-gram) counts all tokens.
        prev_tokens = np.roll(tokens, 1).astype(np.int64)
        starts = np.flatnonzero(prev_tokens == _END)
        lengths = np.diff(starts, append=len(tokens))
        keys = np.zeros((self.order + 1, len(tokens)), np.int64)
        keys[1], keys[2:] = tokens, prev_tokens * self.radix + tokens
        ngram_ids, tails = pd.factorize(keys.ravel(), sort=True)
        heads = np.zeros_like(tails)
        if self.order > 2:
            keys = ngram_ids.reshape(keys.shape) * self.radix
            keys[3] += np.where(prev_tokens == _END, _END, np.roll(prev_tokens, 1))
            ngram_ids, unique_keys = pd.factorize(keys.ravel(), sort=True)
            heads = unique_keys % self.radix
            tails = tails[unique_keys // self.radix]
        sort_order, shards, offsets = _partition_by_shard(tails + heads, self.n_shards)
        inverse_order = np.empty(len(tails), np.int32)
        inverse_order[sort_order] = np.arange(len(tails))
        in_target = np.repeat(block["in_target"][0].as_py(), lengths)
        ngram_ids = inverse_order[ngram_ids].reshape(keys.shape)
        return _BlockIndex(
            heads[sort_order],
            tails[sort_order],
            shards,
            offsets,
            ngram_ids,
            starts,
            lengths,
            in_target,
        )
