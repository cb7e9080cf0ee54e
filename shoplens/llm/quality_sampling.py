"""Selection of documents that read like a target, by importance resampling.

Two generative models draw a text's n-grams independently: one with the
frequencies of the target texts, one with those of all documents. N-grams are
single tokens and pairs of neighbours, hashed into ``BUCKETS`` buckets. The log of
the ratio of both chances, taken per n-gram and scaled to a text of
``TEXT_NGRAMS``, is a document's log-weight: a long text gets no advantage. Adding
Gumbel noise and keeping the highest sums draws documents without replacement
with chances by their weights.

The noise is a hash of the document's id and a seed, so a task that runs again draws
the same. Frequencies of the corpus count every document; those of the target
count a sample of bounded size.

Tokens are runs of letters and digits, and runs of other signs. Defined cases:
null and empty texts have log-weight 0; equal sums go by ``doc_id``; repeated
rows are drawn together or not at all, save at the border; without a target
document every log-weight is 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.ranking import exact_rank
from shoplens.functions.shipping import ensure_library_on_workers
from shoplens.llm import words
from shoplens.sources.storage import ensure_checkpoint_dir

BUCKETS = 1 << 14
TEXT_NGRAMS = 100
#: The target model reads about so many of the target documents.
MAX_TARGET_ROWS = 20_000
SEED = 17

_NO_WORD = np.ones(256, bool)
_NO_WORD[48:58] = _NO_WORD[65:91] = _NO_WORD[97:123] = _NO_WORD[128:] = False
_NO_SIGN = ~_NO_WORD
_NO_SIGN[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def ngram_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every n-gram of the texts."""
    data, borders = words.text_bytes(column)
    parts = [words.spans(data, borders, separator)[:2] for separator in (_NO_WORD, _NO_SIGN)]
    starts = np.concatenate([p[0] for p in parts])
    order = np.argsort(starts, kind="stable")
    hashes = np.concatenate([words.span_hashes(data, *p) for p in parts])[order]
    text = np.searchsorted(borders, starts[order], side="right") - 1
    pairs, same = words.windows(hashes, 2), text[1:] == text[:-1]
    mask = np.uint64(BUCKETS - 1)
    return np.concatenate([hashes & mask, pairs[same] & mask]).astype(np.int64), np.concatenate([text, text[1:][same]])


def count_ngrams(documents: DataFrame) -> np.ndarray:
    """N-grams by bucket: of all rows, and of those where ``target`` holds (2 x BUCKETS)."""

    def run(batches):
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            target = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for first, part in words.text_parts(batch.column(0)):
                bucket, text = ngram_buckets(part)
                counts[0] += np.bincount(bucket, minlength=BUCKETS)
                counts[1] += np.bincount(bucket[target[first + text]], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts[0]), pa.array(counts[1])], ["bucket", "n", "n_target"])

    rows = documents.select("text", "target").mapInArrow(run, "bucket long, n long, n_target long")
    table = rows.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target")).toArrow()
    out = np.zeros((2, BUCKETS))
    for k, name in enumerate(("n", "n_target")):
        out[k, table.column("bucket").to_numpy()] = table.column(name).to_numpy()
    return out


def log_weights(documents: DataFrame, target_ids: DataFrame, max_target_rows: int = MAX_TARGET_ROWS) -> DataFrame:
    """(doc_id, log_weight) of every document; ``target_ids`` holds the ``doc_id`` of target texts."""
    ensure_library_on_workers(documents.sparkSession)
    known = target_ids.select("doc_id").filter("doc_id IS NOT NULL").distinct()
    share = min(1.0, max_target_rows / max(known.count(), 1))
    sample = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).withColumn("target", F.lit(True))
    texts = documents.select("doc_id", "text")
    marked = texts.join(F.broadcast(sample), "doc_id", "left")  # its size is bounded by max_target_rows
    raw, target = count_ngrams(marked.select("text", F.coalesce("target", F.lit(False)).alias("target")))
    ratio = np.zeros(BUCKETS)
    if target.sum():
        ratio = np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))

    def run(batches):
        for batch in batches:
            out = np.zeros(len(batch))
            for first, part in words.text_parts(batch.column(1)):
                bucket, text = ngram_buckets(part)
                n = np.bincount(text, minlength=len(part))
                out[first : first + len(part)] = TEXT_NGRAMS * np.bincount(text, weights=ratio[bucket], minlength=len(part)) / np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out)], ["doc_id", "log_weight"])

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, log_weight double")


def resample(weights: DataFrame, n: int, seed: int = SEED) -> DataFrame:
    """Draw ``n`` rows of (doc_id, log_weight) without replacement: Gumbel top-k."""
    ensure_checkpoint_dir(weights.sparkSession)
    weights = weights.checkpoint()  # ranking reads them twice
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy = weights.withColumn("noisy_weight", F.col("log_weight") - F.log(-F.log(uniform))).withColumn("_all", F.lit(0))
    return exact_rank(noisy, ["_all"], [F.desc("noisy_weight"), F.col("doc_id")]).filter(F.col("rank") <= n).drop("_all")
