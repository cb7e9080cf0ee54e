"""Toxic words and toxic documents by a linear-chain conditional random field.

Each sentence is a chain of words, each word clean or toxic. A word's evidence is
the sum of learned weights of its hashed features: the whole word and its first
4 to 8 bytes, so that inflected and compound forms share weight. Two more weights
join neighbouring tags. Only documents are labelled, not words; the words to
learn from are tagged first: a word of a toxic document is toxic if one of its
features is strongly tied to toxic documents, every other word is clean.

The forward pass gives the sum over all taggings of a sentence. As the tagging
"all clean" has weight 1, that sum also gives the chance that no word is toxic,
and the product over a document's sentences gives the document's score. The
backward pass runs only where a sentence may hold something toxic, and yields the
chance of each word, from which offending spans are cut.

Defined cases: null and empty texts hold no words and get the score of a text
without evidence; repeated documents are scored each; labels of one document that
differ count as toxic; without a toxic or a clean example every score is 0.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.shipping import ensure_library_on_workers
from shoplens.llm import words

FEATURES = 1 << 21
PREFIX_BYTES = (4, 5, 6, 7, 8)
#: A longer run of words without a full stop or line break is cut into chains of this length.
CHAIN_WORDS = 256
#: Learning reads about so many labelled documents, whatever their length, and fewer if they exceed LEARN_BYTES together.
MAX_ROWS = 6_000
LEARN_BYTES = 64 << 20
#: At most so many clean sentences are looked at in each step of learning.
LEARN_CHAINS = 12_000
#: About so many features may look toxic by chance.
CHANCE_FEATURES = 20

_NOT_LETTER = np.ones(256, bool)
_NOT_LETTER[65:91] = _NOT_LETTER[97:123] = _NOT_LETTER[128:] = False
_ENDS_CHAIN = np.zeros(256, bool)
_ENDS_CHAIN[[0x0A, 0x2E]] = True


@dataclass
class Model:
    """Weights of features, of a toxic word after a clean one and after a toxic one; scaling to document labels."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES, np.float32))
    begins: float = -20.0
    goes_on: float = 0.0
    slope: float = 1.0
    shift: float = 0.0


@dataclass
class Chains:
    """Words of some texts: byte spans, features by word, and where texts and chains begin (in words)."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    texts: np.ndarray
    chains: np.ndarray


def read_chains(column: pa.Array) -> Chains:
    data, borders = words.text_bytes(column)
    data = words.lower_case(data)
    starts, ends, texts = words.spans(data, borders, _NOT_LETTER)
    n = len(starts)
    features = np.empty((1 + len(PREFIX_BYTES), n), np.int32)
    mask = np.uint64(FEATURES - 1)
    features[0] = words.span_hashes(data, starts, ends) & mask
    for k, size in enumerate(PREFIX_BYTES, 1):
        features[k] = (words.span_hashes(data, starts, np.minimum(ends, starts + size)) + np.uint64(k)) & mask
    if not n:
        return Chains(starts, ends, features, texts, np.zeros(1, np.int64))
    sentence = np.cumsum(_ENDS_CHAIN[data])[starts]
    new = np.ones(n, bool)
    new[1:] = sentence[1:] != sentence[:-1]
    new[texts[:-1][texts[:-1] < n]] = True
    first = np.flatnonzero(new)
    lengths = np.diff(np.append(first, n))
    if lengths.max() > CHAIN_WORDS:
        within = np.arange(n) - np.repeat(first, lengths)
        first = np.flatnonzero(within % CHAIN_WORDS == 0)
    return Chains(starts, ends, features, texts, np.append(first, n))


def forward(evidence: np.ndarray, chains: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Log of each chain's sum over all taggings, and each word's chance given the words up to it.

    Chains run side by side, longest first, one word of each at a time.
    """
    lengths = np.diff(chains)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = chains[:-1][order], lengths[order]
    odds, begins, goes_on = np.exp(np.minimum(evidence, 60)), np.exp(model.begins), np.exp(model.begins + model.goes_on)
    toxic, total, seen = np.zeros(len(first)), np.zeros(len(first)), np.empty(len(evidence))
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    for step, n in enumerate(active):
        at = first[:n] + step
        up = ((1 - toxic[:n]) * begins + toxic[:n] * goes_on) * odds[at]
        total[:n] += np.log1p(up)
        seen[at] = toxic[:n] = up / (1 + up)
    back = np.empty(len(order))
    back[order] = total
    return back, seen


def marginals(evidence: np.ndarray, chains: np.ndarray, model: Model, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's chance of being toxic, and of following a toxic word as one, given its whole chain."""
    lengths = np.diff(chains)
    order = np.argsort(-lengths, kind="stable")
    last, lengths = chains[1:][order] - 1, lengths[order]
    odds, begins, goes_on = np.exp(np.minimum(evidence, 60)), np.exp(model.begins), np.exp(model.begins + model.goes_on)
    chance, both, rest = seen.copy(), np.zeros(len(evidence)), np.ones(len(order))
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    for step, n in enumerate(active):  # rest: what follows is so many times likelier after a toxic word than after a clean one
        at = last[:n] - step
        up = seen[at] * rest[:n]
        chance[at] = up / (up + 1 - seen[at])
        inner = lengths[:n] > step + 1
        before = np.where(inner, seen[at - 1], 0.0)
        after_toxic, after_clean = before * goes_on, (1 - before) * begins
        both[at] = chance[at] * after_toxic / np.maximum(after_toxic + after_clean, 1e-300)
        rest[:n] = (1 + goes_on * odds[at] * rest[:n]) / (1 + begins * odds[at] * rest[:n])
    return chance, both


def _evidence(chains: Chains, model: Model) -> np.ndarray:
    total = np.zeros(chains.features.shape[1])
    for row in chains.features:
        total += model.weights[row]
    return total


def _by_text(chains: Chains, log_sums: np.ndarray) -> np.ndarray:
    """Per text, the sum over its chains: minus the log of the chance that all is clean."""
    running = np.append(0.0, np.cumsum(log_sums))
    return np.diff(running[np.searchsorted(chains.chains, chains.texts)])


def _score(clean_log: np.ndarray, model: Model) -> np.ndarray:
    logit = np.log(np.expm1(np.clip(clean_log, 1e-12, 30)))
    return 1 / (1 + np.exp(-np.clip(model.slope * logit + model.shift, -40, 40)))


def _first_of_copies(chains: Chains) -> np.ndarray:
    """Which texts share neither their least nor their greatest five-word hash with an earlier one.

    Copies of one toxic document would make each of its words look toxic.
    """
    seen: set[int] = set()
    first = np.zeros(len(chains.texts) - 1, bool)
    whole = chains.features[0].astype(np.uint64)
    for i, (a, b) in enumerate(zip(chains.texts[:-1], chains.texts[1:])):
        shingles = words.windows(whole[a:b], min(5, max(b - a, 1)))
        ends = {int(shingles.min()), int(shingles.max())} if len(shingles) else {0}
        first[i] = not ends & seen
        seen |= ends
    return first


def learn(texts: pa.Array, toxic: np.ndarray, steps: int = 50) -> Model:
    """Fit a model to labelled texts."""
    model = Model()
    if not toxic.any() or toxic.all():  # nothing to tell apart: every document gets the share of toxic labels
        model.slope, model.shift = 0.0, float(np.log((toxic.sum() + 0.5) / ((~toxic).sum() + 0.5)))
        return model
    chains = read_chains(texts)
    n_words = np.diff(chains.texts)
    of_text = np.repeat(np.arange(len(toxic)), n_words)
    single = _first_of_copies(chains)[of_text]
    counts = np.zeros((2, FEATURES))
    for row in chains.features:
        pairs = np.unique(row[single].astype(np.int64) * len(toxic) + of_text[single])  # a document counts once
        counts += [np.bincount(pairs[toxic[pairs % len(toxic)] == k] // len(toxic), minlength=FEATURES) for k in (False, True)]
    ratio = np.log((counts[1] + 0.1) / toxic.sum()) - np.log((counts[0] + 0.1) / (~toxic).sum())
    # A rare feature may stand in toxic documents alone by chance; ask for so many that few do.
    share, df = toxic.mean(), counts.sum(axis=0)
    least = next(m for m in range(2, 100) if (df >= m).sum() * share**m < CHANCE_FEATURES)
    telling = (counts[1] >= least) & (ratio >= 3.5)
    tags = telling[chains.features].any(axis=0) & toxic[of_text]

    # Every chain with a toxic word, and clean ones at even distances: of all, and of those
    # with a word that shares a feature with a toxic one.
    has_toxic = np.logical_or.reduceat(tags, chains.chains[:-1])
    of_toxic = np.zeros(FEATURES, bool)
    of_toxic[chains.features[:, tags]] = True
    alike = np.flatnonzero(np.logical_or.reduceat(of_toxic[chains.features].any(axis=0), chains.chains[:-1]) & ~has_toxic)
    chosen = np.unique(np.concatenate([np.flatnonzero(has_toxic), *[
        x[np.linspace(0, len(x) - 1, min(len(x), LEARN_CHAINS // 2)).astype(np.int64)] for x in (alike, np.arange(len(has_toxic)))
    ]]))
    lengths = np.diff(chains.chains)[chosen]
    borders = np.append(0, np.cumsum(lengths))
    word = np.arange(borders[-1]) + np.repeat(chains.chains[chosen] - borders[:-1], lengths)
    tags = tags[word]
    kept, index = np.unique(chains.features[:, word], return_inverse=True)
    index = index.reshape(len(chains.features), -1)
    weights, speed = np.zeros(len(kept)), np.full(len(kept), 1e-3)
    joint, joint_speed = np.array([-6.0, 0.0]), np.full(2, 1e-3)
    ahead = np.zeros(len(tags), bool)
    ahead[1:] = tags[:-1]
    ahead[borders[:-1]] = False
    for _ in range(steps):
        model.begins, model.goes_on = joint
        evidence = weights[index].sum(axis=0)
        _, seen = forward(evidence, borders, model)
        chance, both = marginals(evidence, borders, model, seen)
        gap = tags - chance
        slope = np.zeros(len(kept))
        for row in index:
            slope += np.bincount(row, weights=gap, minlength=len(kept))
        slope -= 0.05 * weights
        speed += slope * slope
        weights += 0.5 * slope / np.sqrt(speed)
        slope = np.array([gap.sum(), (tags & ahead).sum() - both.sum()]) - 0.05 * joint
        joint_speed += slope * slope
        joint += 0.5 * slope / np.sqrt(joint_speed)
    model.begins, model.goes_on = map(float, joint)
    model.weights[kept] = weights

    # Scale the documents' log-odds to the labels.
    log_sums, _ = forward(_evidence(chains, model), chains.chains, model)
    x = np.log(np.expm1(np.clip(_by_text(chains, log_sums), 1e-12, 30)))
    design = np.stack([x, np.ones_like(x)])
    fit = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(fit @ design, -30, 30)))
        slope = design @ (toxic - p) - 1e-2 * (fit - [1.0, 0.0])
        fit = fit + np.linalg.solve((design * (p * (1 - p))) @ design.T + 1e-2 * np.eye(2), slope).clip(-1, 1)
    model.slope, model.shift = max(float(fit[0]), 1e-3), float(fit[1])
    return model


def training_rows(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """About ``max_rows`` labelled documents, chosen by a hash of their id: (text, toxic)."""
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_rows / max(known.count(), 1))
    sample = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return (
        documents.select("doc_id", "text").filter("text IS NOT NULL")
        .join(F.broadcast(sample), "doc_id")  # its size is bounded by max_rows
        .select("text", "toxic")
    )


def fit_model(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> Model:
    """Learn from a bounded sample of the labelled documents, in one task.

    Only the weights that were learned come back to the driver.
    """
    ensure_library_on_workers(documents.sparkSession)

    def fit(batches):
        held, size = [], 0
        for batch in batches:
            sizes = size + np.cumsum(pc.binary_length(batch.column(0)).to_numpy(zero_copy_only=False))
            n = max(int(np.searchsorted(sizes, LEARN_BYTES, side="right")), int(not held))
            held.append(batch.slice(0, n))
            if n < len(batch):
                break
            size = int(sizes[-1]) if n else size
        rows = pa.Table.from_batches(held, pa.schema([("text", pa.string()), ("toxic", pa.int32())])).combine_chunks()
        text = rows.column("text").chunks or [pa.array([], pa.string())]
        model = learn(pa.concat_arrays(text), rows.column("toxic").to_numpy() > 0)
        kept = np.flatnonzero(model.weights)
        features, weights = pa.array([kept], pa.list_(pa.int32())), pa.array([model.weights[kept]], pa.list_(pa.float32()))
        scalars = pa.array([[model.begins, model.goes_on, model.slope, model.shift]], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([features, weights, scalars], ["features", "weights", "scalars"])

    sample = training_rows(documents, labels, max_rows).selectExpr("text", "CAST(toxic AS INT) AS toxic")
    learned = sample.repartition(1).sortWithinPartitions(F.xxhash64("text")).mapInArrow(fit, "features array<int>, weights array<float>, scalars array<double>").toArrow()
    model = Model()
    if learned.num_rows:
        features, weights, scalars = (learned.column(i).chunk(0).values.to_numpy() for i in range(3))
        model.weights[features] = weights
        model.begins, model.goes_on, model.slope, model.shift = scalars.tolist()
    return model


def score_documents(documents: DataFrame, model: Model, spans: bool = False) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every document.

    With ``spans``, also add ``toxic_spans``: start and end byte of each run of
    words that are likelier toxic than not, in the UTF-8 text.
    """
    ensure_library_on_workers(documents.sparkSession)
    columns = [c for c in documents.columns if c not in ("toxicity", "toxic_spans")]
    source = documents.select(*columns)

    def run(batches):
        for batch in batches:
            scores, found = np.empty(len(batch)), []
            for first, part in words.text_parts(batch.column(columns.index("text"))):
                chains = read_chains(part)
                evidence = _evidence(chains, model)
                log_sums, seen = forward(evidence, chains.chains, model)
                scores[first : first + len(part)] = _score(_by_text(chains, log_sums), model)
                if spans:
                    found += toxic_spans(chains, evidence, log_sums, seen, model, words.text_bytes(part)[1])
            out = [*batch.columns, pa.array(scores)]
            names = [*columns, "toxicity"]
            if spans:
                out.append(pa.array(found, pa.list_(pa.list_(pa.int64()))))
                names.append("toxic_spans")
            yield pa.RecordBatch.from_arrays(out, names)

    schema = ", ".join(f"`{c}` {source.schema[c].dataType.simpleString()}" for c in columns)
    return source.mapInArrow(run, f"{schema}, toxicity double" + ", toxic_spans array<array<bigint>>" * spans)


def toxic_spans(chains: Chains, evidence: np.ndarray, log_sums: np.ndarray, seen: np.ndarray, model: Model, borders: np.ndarray) -> list[list[list[int]]]:
    """Per text, the byte spans of its runs of toxic words. Chains that are surely clean are left out."""
    out: list[list[list[int]]] = [[] for _ in range(len(borders) - 1)]
    held = np.flatnonzero(log_sums > 0.1)
    for k in held:
        a, b = chains.chains[k], chains.chains[k + 1]
        chance, _ = marginals(evidence[a:b], np.array([0, b - a]), model, seen[a:b])
        row = int(np.searchsorted(chains.texts, a, side="right")) - 1
        before = -2
        for i in np.flatnonzero(chance > 0.5):
            start, end = int(chains.starts[a + i] - borders[row]), int(chains.ends[a + i] - borders[row])
            if i == before + 1:
                out[row][-1][1] = end
            else:
                out[row].append([start, end])
            before = i
    return out
