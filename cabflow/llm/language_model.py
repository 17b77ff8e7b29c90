"""Log-probabilities of texts under a context-tree weighting model of their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.tables import stored
from cabflow.llm.text import as_bytes, batches_by_size, hashes

DEPTH = 5  # bytes of context
_SHARED = 3  # bytes of context that all bytes counted in one subtree share
_WORD = np.uint64(1 << 63)
_HALF = np.log(0.5)


def _sequence(text: bytes | None) -> bytes:
    """The words with A-Z lower-cased, one space between them and a line break as their end."""
    return b" ".join((text or b"").lower().split()) + b"\n"


def _bytes_in_context(sequences: list[bytes], step: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(keys, sequence): every byte with the DEPTH bytes before it, the nearest in the highest place; `step` bytes at a time."""
    start = b"\n" * DEPTH
    data = np.frombuffer(start + start.join(sequences), np.uint8)
    sizes = np.array([len(s) + DEPTH for s in sequences])
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    inside = np.ones(len(data), bool)
    inside[(np.cumsum(sizes) - sizes)[:, None] + np.arange(DEPTH)] = False
    for low in range(DEPTH, len(data), step):
        part = data[low - DEPTH : low + step].astype(np.uint64)
        keys = part[DEPTH:].copy()
        for back in range(1, DEPTH + 1):
            keys |= part[DEPTH - back : len(part) - back] << np.uint64(8 * (DEPTH + 1 - back))
        own = inside[low : low + step]
        yield keys[own], owner[low : low + step][own]


def _tokens(sequences: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, token, counts): the distinct tokens, the place of each token among them in order, and how many each text has.

    A text without words has an empty one, with key 0, before its end.
    """
    lists = pc.split_pattern(pa.array([s[:-1] + b" \n" for s in sequences], pa.binary()), b" ")
    tokens = lists.flatten().dictionary_encode()
    words = tokens.dictionary.to_pylist()
    keys = hashes(words) | _WORD
    keys[[w == b"" for w in words]] = 0
    return keys, tokens.indices.to_numpy(), pc.list_value_length(lists).to_numpy().astype(np.int64)


def _distinct(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """All keys in order, each once with the sum of its counts."""
    keys, counts = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(counts, starts)


def _packed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Blocks of about `size` bytes: one row with the texts, then one for each distinct key and how often it is learned."""
    codec = pa.Codec("zstd")
    block, ids, texts, held, found = None, [], [], 0, []

    def flush() -> Iterator[pa.RecordBatch]:
        data = b"".join(texts)
        yield pa.RecordBatch.from_pydict({
            "block": pa.array([block]), "key": pa.array([None], pa.int64()), "n": pa.array([len(data)], pa.int64()),
            "ids": pa.array([ids], pa.list_(pa.int64())), "texts": pa.array([codec.compress(data, asbytes=True)], pa.binary())})
        keys, counts = _distinct(found)
        for low in range(0, len(keys), 50_000):
            some = keys[low : low + 50_000].view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(np.full(len(some), block)), "key": pa.array(some), "n": pa.array(counts[low : low + 50_000]),
                "ids": pa.nulls(len(some), pa.list_(pa.int64())), "texts": pa.nulls(len(some), pa.binary())})

    for batch in batches_by_size(batches, 2_000_000):
        sequences = [_sequence(t) for t in as_bytes(batch.column("text"))]
        learned = batch.column("learn").to_numpy(zero_copy_only=False).astype(bool)
        for known in (True, False):
            some = [s for s, learn in zip(sequences, learned) if learn == known]
            if not some:
                continue
            keys, tokens, _ = _tokens(some)
            found.append((keys[keys > 0], np.bincount(tokens)[keys > 0] * known))
            del tokens
            for keys, _ in _bytes_in_context(some, 2_000_000):
                keys, counts = np.unique(keys, return_counts=True)
                found.append((keys, counts * known))
        if sum(len(k) for k, _ in found) > 1_500_000:
            found = [_distinct(found)]
        block = batch.column("place")[0].as_py() if block is None else block
        ids += batch.column("id").to_pylist()
        texts += sequences
        held += sum(map(len, sequences))
        if held >= size:
            yield from flush()
            block, ids, texts, held, found = None, [], [], 0, []
    if ids:
        yield from flush()


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, eight steps up where it is exact to the last digits."""
    low = np.prod([x + k for k in range(8)], axis=0)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(low)


def kt_block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that the Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _shorter(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, ...]:
    """The nodes one byte of context nearer to the root, and for each given node its place among them."""
    nodes, up = np.unique(nodes >> 16 << 8 | nodes & 255, return_inverse=True)
    return nodes, up, *(np.bincount(up, x, len(nodes)) for x in (zeros, ones, weight))


def _weighted(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node's log-probability, half its own estimate and half that of the nodes below, and its own share in that."""
    own = kt_block(zeros, ones) + _HALF
    weight = np.logaddexp(own, below + _HALF)
    return weight, np.exp(own - weight)


def _subtree(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, pd.DataFrame]:
    """For bytes in context (whole subtrees of them) the probability of their 8 bits, mixed from DEPTH up to _SHARED.

    Also returns the sums that the nodes above need.  A node is a context and
    the bits before the one that it predicts, with a 1 in front.
    """
    symbol, context = keys & 255, keys >> 8
    mixed, above = np.empty((len(keys), 8), np.float32), []
    for bit in range(8):
        one = symbol >> (7 - bit) & 1
        nodes, row = np.unique(context << 8 | 1 << bit | symbol >> (8 - bit), return_inverse=True)
        zeros, ones = np.bincount(row, counts * (1 - one)), np.bincount(row, counts * one)
        weight = kt_block(zeros, ones)
        p = (np.where(one, ones[row], zeros[row]) + 0.5) / (zeros + ones + 1)[row]
        for _ in range(DEPTH - _SHARED):
            nodes, up, zeros, ones, below = _shorter(nodes, zeros, ones, weight)
            weight, share = _weighted(zeros, ones, below)
            row = up[row]
            p = share[row] * (np.where(one, ones[row], zeros[row]) + 0.5) / (zeros + ones + 1)[row] + (1 - share[row]) * p
        mixed[:, bit] = p
        nodes, _, zeros, ones, below = _shorter(nodes, zeros, ones, weight)
        above.append(pd.DataFrame({"key": nodes, "zeros": zeros, "ones": ones, "below": below}))
    return mixed, pd.concat(above)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole subtrees from rows that come in order of their keys."""
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def mix(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        mixed, above = _subtree(keys, counts)
        none = pa.nulls(len(keys), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array([p.tobytes() for p in mixed], pa.binary()), none, none, none],
                                         names=["key", "mixed", "zeros", "ones", "below"])
        yield pa.RecordBatch.from_pydict({"key": pa.array(above["key"]), "mixed": pa.nulls(len(above), pa.binary()),
                                          **{c: pa.array(above[c]) for c in ("zeros", "ones", "below")}})

    for batch in batches:
        keys = np.append(keys, batch.column("key").to_numpy())
        counts = np.append(counts, batch.column("n").to_numpy())
        if len(keys) >= 200_000:
            subtree = keys >> 8 * (DEPTH + 1 - _SHARED)
            whole = int(np.searchsorted(subtree, subtree[-1]))
            if whole:
                yield from mix(keys[:whole], counts[:whole])
                keys, counts = keys[whole:], counts[whole:]
    if len(keys):
        yield from mix(keys, counts)


def _upper_tree(nodes: pd.DataFrame) -> pd.DataFrame:
    """What the layers from these nodes to the root make of the probability p found below them.

    The final probability of a bit is zero (or one) + kept * p.
    """
    nodes = nodes.sort_values("key")
    keys, zeros, ones, below = (nodes[c].to_numpy() for c in ("key", "zeros", "ones", "below"))
    place, given, kept = np.arange(len(keys)), np.zeros((2, len(keys))), np.ones(len(keys))
    for depth in range(_SHARED - 1, -1, -1):
        weight, share = _weighted(zeros, ones, below)
        estimates = (np.stack([zeros, ones]) + 0.5) / (zeros + ones + 1)
        given = (share * estimates)[:, place] + (1 - share)[place] * given
        kept = (1 - share)[place] * kept
        if depth:
            keys, up, zeros, ones, below = _shorter(keys, zeros, ones, weight)
            place = up[place]
    return pd.DataFrame({"key": nodes["key"].to_numpy(), "zero": given[0], "one": given[1], "kept": kept})


def context_tree(grams: DataFrame) -> DataFrame:
    """(key, value): log10 of each byte's probability after its context, for bytes in context (key) learned n times.

    Every byte is eight binary decisions.  For each decision and each length
    of context from 0 to DEPTH there is a Krichevsky-Trofimov estimate, and
    they are mixed by how well each context predicted all that was learned.

    Subtrees that share _SHARED bytes of context are mixed on their own; none
    holds over 2^24 keys.  What lies above has at most 2^16 contexts of 255
    nodes and is solved by itself, then sent to all tasks.
    """
    shared = F.shiftright("key", 8 * (DEPTH + 1 - _SHARED))
    ordered = grams.repartition(shared).sortWithinPartitions("key").select("key", "n")
    parts = stored(ordered.mapInArrow(_subtrees, "key long, mixed binary, zeros double, ones double, below double"), "subtrees")
    nodes = parts.where("mixed is null").groupBy("key").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")])
    upper = _upper_tree(nodes.toPandas())
    sent = grams.sparkSession.sparkContext.broadcast({c: upper[c].to_numpy() for c in upper})

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = sent.value
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("key").to_numpy()
            mixed = np.frombuffer(b"".join(batch.column("mixed").to_pylist()), np.float32).reshape(-1, 8)
            value, context, symbol = np.zeros(len(keys)), keys >> 8 * (DEPTH + 2 - _SHARED), keys & 255
            for bit in range(8):
                at = np.searchsorted(tree["key"], context << 8 | 1 << bit | symbol >> (8 - bit))
                given = np.where(symbol >> (7 - bit) & 1, tree["one"][at], tree["zero"][at])
                value += np.log10(given + tree["kept"][at] * mixed[:, bit])
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(value)], names=["key", "value"])

    return parts.where("mixed is not null").select("key", "mixed").mapInArrow(finish, "key long, value double")


def _summed(sequences: list[bytes], keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each text the sum over its bytes, the sum over its tokens, how many tokens there are, and how many have a value."""
    score = np.zeros(len(sequences))
    for own, owner in _bytes_in_context(sequences, 65_000 * (DEPTH + 1)):
        # Sorted with the text in the low bits, each distinct key is looked up once.  A step holds under 2^16 texts.
        first = owner[0]
        own = np.sort(own << np.uint64(16) | (owner - first).astype(np.uint64))
        owner, own = (own & np.uint64(65535)).astype(np.int64), own >> np.uint64(16)
        starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        logs = np.repeat(values[np.searchsorted(keys, own[starts])], np.diff(np.append(starts, len(own))))
        sums = np.bincount(owner, logs)
        score[first : first + len(sums)] += sums
    distinct, token, counts = _tokens(sequences)
    # The empty word has no value and is no token.
    logs = np.where(distinct > 0, values[np.searchsorted(keys, distinct) % len(keys)], 0.0)[token]
    firsts = np.cumsum(counts) - counts
    tokens = counts - (distinct == 0)[token[firsts]]
    return score, np.add.reduceat(logs, firsts), tokens, np.add.reduceat((logs > 0).astype(np.int64), firsts)


def _scored(texts: pa.Table, found: pa.Table, total: int, distinct: int) -> pa.Table:
    """The sums of all texts of a block, with the values of all its keys at hand."""
    keys = found.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, values = keys[order], found.column("value").to_numpy()[order]
    data = pa.Codec("zstd").decompress(texts.column("texts")[0].as_py(), decompressed_size=texts.column("n")[0].as_py(), asbytes=True)
    sequences = [s + b"\n" for s in data[:-1].split(b"\n")]
    n_bytes = np.array([len(s) for s in sequences])
    parts = np.flatnonzero(np.diff(np.cumsum(n_bytes) // 2_000_000, prepend=-1)).tolist() + [len(sequences)]
    score, base, tokens, known = map(np.concatenate, zip(*[_summed(sequences[a:b], keys, values) for a, b in pairwise(parts)]))
    return pa.table({
        "doc_id": texts.column("ids").combine_chunks().flatten(), "n_tokens": tokens, "n_known": known,
        "train_tokens": np.full(len(tokens), total), "base_score": base - tokens * np.log10(total + distinct + 1), "score": score,
        "bits_per_byte": -score * np.log2(10) / n_bytes})


def score_texts(docs: DataFrame, learn: Column, block_bytes: int = 40_000_000) -> DataFrame:
    """Each text's log10 probability (score), learned from the rows where `learn` holds, and its code length in bits_per_byte.

    A text counts as its words with A-Z lower-cased, one blank between them
    and an end, so layout costs nothing.  base_score is a simple yardstick:
    each token's own frequency in the train_tokens learned, one added to every
    count; n_known of the n_tokens were learned at all.

    Whole texts are packed into blocks.  A block asks once for each distinct
    token and byte in context, so what crosses the network are the counts of
    those and their answers, never a row per byte.  Tokens are told apart by
    63 bits of a hash.  A null text is an empty text, and one row is returned
    for every row of `docs`.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("place"), F.col("doc_id").cast("long").alias("id"), "text",
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    packed = stored(rows.mapInArrow(lambda it: _packed(it, block_bytes), "block long, key long, n long, ids array<long>, texts binary"), "blocks")
    seen = packed.where("ids is null").select("block", "key", "n")
    counted = stored(seen.groupBy("key").agg(F.sum("n").alias("n")), "counts")
    words = counted.where("key < 0")
    size = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
    total, distinct = size.total, size.distinct
    values = words.select("key", F.log10(F.col("n") + 1).alias("value")).union(context_tree(counted.where("key >= 0")))
    found = seen.select("block", "key").join(values, "key").select(F.col("block").alias("asker"), "key", "value")
    texts = packed.where("ids is not null").select("block", "n", "ids", "texts")
    return texts.groupBy("block").cogroup(found.groupBy("asker")).applyInArrow(
        lambda a, b: _scored(a, b, total, distinct),
        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")
