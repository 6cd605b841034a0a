"""Score texts with a hierarchical Pitman-Yor bigram model (Teh, 2006).

In the Chinese restaurant representation, each context word has a restaurant. Each of its tables
adds a customer to the shared parent restaurant, whose base distribution is uniform over the
vocabulary plus one unknown word.

A Gibbs sweep resamples all context restaurants, shard by shard, and then the parent. As is usual
for a distributed sampler, shards see the parent's state from the start of the sweep. A bigram or
word with one customer always has one table, so only repeated ones are resampled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.llm.arrays import mix64, pack_integers, unpack_integers
from payloom.llm.bigrams import (
    BLOCK_BYTES,
    SEEN_ONCE,
    SHARD_TOKENS,
    UNSEEN,
    BigramCounts,
    ShardGrid,
    count_bigrams,
    list_to_numpy,
    to_single_row_table,
    get_row,
)
from payloom.llm.columns import null_as_empty
from payloom.llm.seating import sample_gamma, sample_table_counts
from payloom.llm.steps import checkpoint, checkpoint_with_totals
from payloom.sources.scratch import release_materialized

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

_BATCHES_AT_ONCE = 30

_SEATING_SCHEMA = "shard long, seating binary, word array<long>, tables array<long>, customers array<long>"
_STAT_COLUMNS = ("tables", "customers", "parent_tables")
_SCORES_SCHEMA = (
    "held_out boolean, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings. Predictions are averaged over ``samples`` sweeps after ``burn_in``.

    All restaurants share the same ``strength``; the discounts are estimated from the counts.
    ``block_bytes`` and ``shard_tokens`` limit per-task memory and do not affect the scores.
    """

    burn_in: int = 3
    samples: int = 3
    strength: float = 1.0
    seed: int = 0
    block_bytes: int = BLOCK_BYTES
    shard_tokens: int = SHARD_TOKENS


@dataclass(frozen=True)
class _Priors:
    strength: float
    discount: float
    parent_discount: float
    outcomes: int
    seed: int

    def seeds(self, hashes: np.ndarray, sweep: int, stream_id: int) -> np.ndarray:
        salt = np.random.SeedSequence([self.seed, sweep, stream_id]).generate_state(
            1, np.uint64
        )
        return mix64(hashes.view(np.uint64) ^ salt)


@dataclass(frozen=True)
class _ParentTotals:
    """Customer and table totals of the parent restaurant after a sweep."""

    priors: _Priors
    sweep: int
    customers: int
    tables: int

    def probability(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        strength = self.priors.strength
        discount = self.priors.parent_discount
        backoff_mass = (strength + discount * self.tables) / self.priors.outcomes
        return (customers - discount * tables + backoff_mass) / (
            strength + self.customers
        )


def _estimate_discount(singletons: int, doubletons: int) -> float:
    """Return the leave-one-out estimate (Ney, Essen and Kneser, 1994), clamped to [0.1, 0.95]."""
    return min(max((singletons + 1) / (singletons + 2 * doubletons + 2), 0.1), 0.95)


def _seat_contexts(parent: _ParentTotals, shard: pa.Table, words: pa.Table) -> pa.Table:
    """Resample a shard's table counts. Per-word totals exclude each bigram's first table."""
    priors, sweep = parent.priors, parent.sweep + 1
    vocab = list_to_numpy(shard["menu"][0])
    words = words.take(pc.index_in(vocab, words["word"].combine_chunks()))
    tables, customers, parent_tables = (
        words[name].to_numpy() for name in _STAT_COLUMNS
    )
    auxiliary = sample_gamma(
        priors.strength / priors.discount + tables, priors.seeds(vocab, sweep, 0)
    )

    context, word, counts = (
        unpack_integers(shard["dishes"][0]).astype(np.int64).reshape(3, -1)
    )
    rate = (
        priors.discount
        * auxiliary[context]
        * parent.probability(customers, parent_tables)[word]
    )
    seeds = priors.seeds(vocab, sweep, 1)[context] + vocab.view(np.uint64)[word]
    table_counts = sample_table_counts(counts, rate, priors.discount, seeds)
    extra_tables, extra_customers = (
        np.bincount(indices, table_counts - 1, len(vocab)).astype(np.int64)
        for indices in (context, word)
    )
    has_extra = extra_tables + extra_customers > 0
    return to_single_row_table(
        shard=shard["shard"][0].as_py(),
        seating=pack_integers(table_counts),
        word=vocab[has_extra],
        tables=extra_tables[has_extra],
        customers=extra_customers[has_extra],
    )


def _seat_parent(
    before: _ParentTotals, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    priors, sweep = before.priors, before.sweep + 1
    shape = np.array([priors.strength / priors.parent_discount + max(before.tables, 1)])
    auxiliary = sample_gamma(shape, priors.seeds(np.zeros(1, np.int64), sweep, 2))
    rate = priors.parent_discount * auxiliary / priors.outcomes
    for batch in map(pa.concat_batches, batched(batches, _BATCHES_AT_ONCE)):
        seeds = priors.seeds(batch["word"].to_numpy(), sweep, 3)
        customers = batch["customers"].to_numpy()
        tables = sample_table_counts(
            customers, rate.repeat(len(batch)), priors.parent_discount, seeds
        )
        yield batch.append_column("parent_tables", pa.array(tables))


def _run_sweeps(
    counts: BigramCounts, priors: _Priors
) -> Iterator[tuple[DataFrame, DataFrame, _ParentTotals]]:
    """Yield the shard seatings, word statistics and parent totals after each Gibbs sweep.

    The chain starts with one table per bigram.
    """
    initial_stats = counts.words.filter("count > 1").selectExpr(
        "word", "followers AS tables", "leaders AS customers"
    )
    shard_words = counts.shards.selectExpr("shard AS asker", "explode(menu) AS word")

    def resample_parent(
        words: DataFrame, before: _ParentTotals
    ) -> tuple[DataFrame, _ParentTotals]:
        schema = "word long, tables long, customers long, parent_tables long"
        words, totals = checkpoint_with_totals(
            words.mapInArrow(partial(_seat_parent, before), schema),
            customers=F.sum("customers"),
            tables=F.sum("parent_tables"),
        )
        singletons = counts.vocabulary - totals["rows"]
        customers = totals["customers"] + singletons
        tables = totals["tables"] + singletons
        return words, _ParentTotals(priors, before.sweep + 1, customers, tables)

    def resample_contexts(words: DataFrame, parent: _ParentTotals) -> DataFrame:
        return checkpoint(
            counts.shards.select("shard", "menu", "dishes")
            .groupBy("shard")
            .cogroup(
                shard_words.join(words.hint("shuffle_hash"), "word").groupBy("asker")
            )
            .applyInArrow(
                lambda shard, stats: _seat_contexts(parent, shard, stats),
                _SEATING_SCHEMA,
            )
        )

    words, parent = resample_parent(
        initial_stats, _ParentTotals(priors, 0, counts.vocabulary, counts.vocabulary)
    )
    while True:
        seating = resample_contexts(words, parent)
        word_stats = (
            initial_stats.union(
                seating.select(F.inline(F.arrays_zip("word", "tables", "customers")))
            )
            .groupBy("word")
            .agg(F.sum("tables").alias("tables"), F.sum("customers").alias("customers"))
        )
        words, parent = resample_parent(word_stats, parent)
        yield seating, words, parent


def _lookup_bigram_stats(shard: pa.Table, seatings: pa.Table) -> pa.Table:
    """Return each block's bigram customer counts, and their table counts summed over samples."""
    row = get_row(shard)
    fixed_counts = np.array([UNSEEN, SEEN_ONCE])
    customers = np.append(
        fixed_counts, unpack_integers(row["dishes"]).astype(np.int64).reshape(3, -1)[2]
    )
    tables = sum(
        np.append(fixed_counts, unpack_integers(value).astype(np.int64))
        for value in seatings["seating"]
    )
    indices_by_block = np.split(
        unpack_integers(row["answers"]), list_to_numpy(row["asked"]).cumsum()[:-1]
    )
    return pa.table(
        {
            "block": list_to_numpy(row["blocks"]),
            "shard": np.full(len(indices_by_block), row["shard"].as_py()),
            "customers": [
                pack_integers(customers[indices]) for indices in indices_by_block
            ],
            "tables": [pack_integers(tables[indices]) for indices in indices_by_block],
        }
    )


def _pack_word_stats(words: pa.Table) -> pa.Table:
    """Pack one block's word statistics into a matrix in vocabulary order."""
    order = words["nth"].to_numpy().argsort()
    columns = words.drop_columns(["block", "nth"]).columns
    packed_stats = [pack_integers(column.to_numpy()[order]) for column in columns]
    return to_single_row_table(
        block=words["block"][0].as_py(), figures=pa.array(packed_stats)
    )


def _word_stats_by_block(
    counts: BigramCounts, samples: tuple[DataFrame, ...]
) -> DataFrame:
    """Return each block's per-word training counts, followed by ``_STAT_COLUMNS`` per sample."""
    words = counts.words.select("word", "count")
    for i, sample in enumerate(samples):
        renamed = sample.withColumnsRenamed(
            {name: f"{name}_{i}" for name in _STAT_COLUMNS}
        )
        words = words.join(renamed, "word", "left")
    # Every statistic is 1 for a word seen once and 0 for an unknown word.
    stat_columns = (
        F.coalesce(name, "count", F.lit(0)).alias(name) for name in words.columns[1:]
    )
    # Checkpoint here so that the job's two largest shuffles are not on disk at the same time.
    joined = checkpoint(
        counts.blocks.select("block", F.posexplode("vocabulary").alias("nth", "word"))
        .join(words.hint("shuffle_hash"), "word", "left")
        .select("block", "nth", *stat_columns)
    )
    schema = "block long, figures array<binary>"
    by_block = checkpoint(
        joined.groupBy("block").applyInArrow(_pack_word_stats, schema)
    )
    release_materialized(joined)
    return by_block


def _score_block(
    grid: ShardGrid,
    tokens: int,
    parents: tuple[_ParentTotals, ...],
    blocks: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    priors, block, answers = (
        parents[0].priors,
        get_row(blocks),
        answers.sort_by("shard"),
    )
    _, context, word, bigram = grid.bigrams(block)
    count, *word_stats = (
        unpack_integers(value).astype(np.float64) for value in block["figures"]
    )
    customers, tables = (
        np.concatenate([unpack_integers(value) for value in answers[name]])
        for name in ("customers", "tables")
    )
    mass = customers - priors.discount / len(parents) * tables
    for i, parent in enumerate(parents):
        context_tables, *parent_stats = word_stats[len(_STAT_COLUMNS) * i :][
            : len(_STAT_COLUMNS)
        ]
        backoff_mass = (priors.strength + priors.discount * context_tables) / len(
            parents
        )
        mass += backoff_mass[context] * parent.probability(*parent_stats)[word]
    log_probs = np.log10(mass / (priors.strength + count)[context])
    base_log_probs = np.log10(
        (count + BASE_SMOOTHING) / (tokens + BASE_SMOOTHING * priors.outcomes)
    )

    sizes = list_to_numpy(block["sizes"])
    token_ids = word[bigram]
    starts = sizes.cumsum() - sizes
    return pa.table(
        {
            "doc_id": block["doc_ids"].values,
            "held_out": ~list_to_numpy(block["trains"]),
            "n_tokens": sizes,
            "n_known": np.add.reduceat((count > 0)[token_ids], starts, dtype=np.int64),
            "base_score": np.add.reduceat(base_log_probs[token_ids], starts),
            "score": np.add.reduceat(log_probs[bigram], starts),
        }
    )


def score_texts(
    docs: DataFrame, is_train: Column, config: SamplerConfig = SamplerConfig()
) -> DataFrame:
    """Train on the documents where ``is_train`` is true, then score all documents.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Each row
    (``doc_id``, ``text``) yields ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, its log10 probability as ``score``, its ``perplexity``, and a
    baseline ``base_score`` from a unigram model with add-0.1 smoothing.

    Null text is treated as empty and has only the end token. Long texts are not truncated. Rows
    where ``is_train`` is null are held out. IDs may be null or duplicated, and every duplicate row
    is counted. With no training data, all tokens map to the unknown word and score 0. Other
    columns are ignored, and empty input returns no rows.
    """
    if config.samples < 1 or config.strength <= 0:
        raise ValueError(
            "the sampler needs at least one sample and a positive strength"
        )
    texts = docs.select(
        "doc_id",
        F.coalesce(is_train, F.lit(False)).alias("trains"),
        null_as_empty("text").alias("text"),
    )
    counts = count_bigrams(texts, config.block_bytes, config.shard_tokens)
    discounts = _estimate_discount(*counts.rare_bigrams), _estimate_discount(
        *counts.rare_words
    )
    chain = _run_sweeps(
        counts, _Priors(config.strength, *discounts, counts.vocabulary + 1, config.seed)
    )
    burn_in_dfs = [df for *dfs, _ in islice(chain, config.burn_in) for df in dfs]
    seatings, samples, parents = zip(*islice(chain, config.samples))

    all_seatings = reduce(lambda acc, df: acc.union(df), seatings).select(
        "shard", "seating"
    )
    bigram_stats = checkpoint(
        counts.shards.select("shard", "dishes", "blocks", "asked", "answers")
        .groupBy("shard")
        .cogroup(all_seatings.groupBy("shard"))
        .applyInArrow(
            _lookup_bigram_stats,
            "block long, shard long, customers binary, tables binary",
        )
    )
    release_materialized(counts.shards, *burn_in_dfs, *seatings)
    word_stats = _word_stats_by_block(counts, samples)
    release_materialized(counts.words, *samples)

    score_block = partial(_score_block, counts.grid, counts.tokens, parents)
    scored = (
        counts.blocks.drop("common", "common_counts")
        .join(word_stats.hint("merge"), "block")
        .groupBy("block")
        .cogroup(bigram_stats.groupBy("block"))
        .applyInArrow(
            lambda block, stats: score_block(block, stats),
            f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_SCORES_SCHEMA}",
        )
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
