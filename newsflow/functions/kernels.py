"""Per-pair sequence kernels used inside Arrow-batched Python workers.

These are the per-pair loops of the evaluation metrics: clipped n-gram
counts, longest common subsequences, METEOR's alignment walk and BERTScore's
greedy cosine matching.  Each takes the token lists of one pair that Spark
already produced; Spark distributes the pairs.
"""

from __future__ import annotations

from collections import Counter

import numpy as np


def f_measure(hits: float, n_pred: int, n_ref: int) -> tuple[float, float, float]:
    """(P, R, F) with each 0 where its denominator is 0."""
    p = hits / n_pred if n_pred else 0.0
    r = hits / n_ref if n_ref else 0.0
    f = 2 * p * r / (p + r) if p + r > 0 else 0.0
    return p, r, f


def lcs_length(a: list[str], b: list[str]) -> int:
    """Length of a longest common subsequence, bit-parallel over ``a``.

    Each token of ``b`` updates one integer whose zero bits mark LCS
    positions in ``a`` (Allison-Dix / Hyyrö), so the cost is |b| big-integer
    operations instead of |a| * |b| Python steps.
    """
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, tok in enumerate(a):
        masks[tok] = masks.get(tok, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for tok in b:
        u = v & masks.get(tok, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def lcs_positions(ref: list[str], cand: list[str]) -> list[int]:
    """Positions in ``ref`` of one LCS with ``cand``.

    Walks back from both ends: equal tokens match; otherwise step back in
    ``cand`` when that keeps a strictly longer LCS, else step back in ``ref``.
    Lengths come from the bits that :func:`lcs_length` computes, kept for each token of ``ref``:
    the zeros among the first ``j`` count the LCS with ``cand[:j]``.
    """
    masks: dict[str, int] = {}
    for j, tok in enumerate(cand):
        masks[tok] = masks.get(tok, 0) | (1 << j)
    full = v = (1 << len(cand)) - 1
    rows = [v]
    for tok in ref:
        u = v & masks.get(tok, 0)
        v = ((v + u) | (v - u)) & full
        rows.append(v)
    out = []
    i, j = len(ref), len(cand)
    length = j - rows[i].bit_count()
    while length:
        if ref[i - 1] == cand[j - 1]:
            out.append(i - 1)
            i, j, length = i - 1, j - 1, length - 1
        elif rows[i] >> (j - 1) & 1 and j - (rows[i - 1] & ((1 << j) - 1)).bit_count() < length:
            j -= 1
        else:
            i -= 1
    out.reverse()
    return out


def rouge_lsum(pred_sents: list[list[str]], ref_sents: list[list[str]]) -> tuple[float, float, float]:
    """Summary-level ROUGE-L from union LCS over sentences, with clipped hits."""
    pred_sents = [s for s in pred_sents if s]
    ref_sents = [s for s in ref_sents if s]
    n_pred = sum(len(s) for s in pred_sents)
    n_ref = sum(len(s) for s in ref_sents)
    if not n_pred or not n_ref:
        return 0.0, 0.0, 0.0
    left_pred = Counter(t for s in pred_sents for t in s)
    left_ref = Counter(t for s in ref_sents for t in s)
    hits = 0
    for r in ref_sents:
        union: set[int] = set()
        for c in pred_sents:
            union.update(lcs_positions(r, c))
        for i in sorted(union):
            tok = r[i]
            if left_pred[tok] > 0 and left_ref[tok] > 0:
                hits += 1
                left_pred[tok] -= 1
                left_ref[tok] -= 1
    return f_measure(hits, n_pred, n_ref)


def align_from_right(pred: list[str], ref: list[str], pred_keys: list[str],
                     ref_keys: list[str], taken_pred: set[int],
                     taken_ref: set[int]) -> list[tuple[int, int]]:
    """Pair still-free prediction tokens, last to first, with the rightmost
    still-free reference token having the same key."""
    free: dict[str, list[int]] = {}
    for j, key in enumerate(ref_keys):
        if j not in taken_ref:
            free.setdefault(key, []).append(j)
    pairs = []
    for i in range(len(pred) - 1, -1, -1):
        if i in taken_pred:
            continue
        slots = free.get(pred_keys[i])
        if slots:
            j = slots.pop()
            pairs.append((i, j))
            taken_pred.add(i)
            taken_ref.add(j)
    return pairs


def meteor_score(pred: list[str], ref: list[str], stemmer=None,
                 synonyms: dict[str, set[str]] | None = None,
                 alpha: float = 0.9, beta: float = 3.0,
                 gamma: float = 0.5) -> tuple[float, int, int]:
    """(score, matches, chunks): exact stage, then optional stem and synonym stages."""
    taken_pred: set[int] = set()
    taken_ref: set[int] = set()
    pairs = align_from_right(pred, ref, pred, ref, taken_pred, taken_ref)
    if stemmer is not None:
        ps = [stemmer(t) for t in pred]
        rs = [stemmer(t) for t in ref]
        pairs += align_from_right(pred, ref, ps, rs, taken_pred, taken_ref)
    if synonyms:
        pairs += _synonym_stage(pred, ref, synonyms, taken_pred, taken_ref)
    m = len(pairs)
    if m == 0:
        return 0.0, 0, 0
    pairs.sort()
    chunks = 1
    for (i0, j0), (i1, j1) in zip(pairs, pairs[1:]):
        if i1 != i0 + 1 or j1 != j0 + 1:
            chunks += 1
    p = m / len(pred)
    r = m / len(ref)
    fmean = p * r / (alpha * p + (1 - alpha) * r)
    penalty = gamma * (chunks / m) ** beta
    return fmean * (1 - penalty), m, chunks


def _synonym_stage(pred, ref, synonyms, taken_pred, taken_ref):
    pairs = []
    for i in range(len(pred) - 1, -1, -1):
        if i in taken_pred:
            continue
        options = synonyms.get(pred[i], set())
        for j in range(len(ref) - 1, -1, -1):
            if j not in taken_ref and (ref[j] in options or pred[i] in synonyms.get(ref[j], ())):
                pairs.append((i, j))
                taken_pred.add(i)
                taken_ref.add(j)
                break
    return pairs


def rouge_n(pred: list[str], ref: list[str], n: int) -> tuple[float, float, float]:
    """(P, R, F) of clipped n-gram overlap: sum over n-grams of the smaller count."""
    pg = Counter(tuple(pred[i:i + n]) for i in range(len(pred) - n + 1))
    rg = Counter(tuple(ref[i:i + n]) for i in range(len(ref) - n + 1))
    hits = sum(min(c, rg[g]) for g, c in pg.items() if g in rg)
    return f_measure(hits, max(len(pred) - n + 1, 0), max(len(ref) - n + 1, 0))


# Vector lookup tables already unpacked in this worker process, by table key;
# only the most recent few are kept, since a long-lived worker serves many jobs.
_LOOKUPS: dict[str, tuple[dict[str, int], object]] = {}
_MAX_LOOKUPS = 2


def vector_lookup(broadcast) -> tuple[dict[str, int], object]:
    """(token -> row, unit-vector matrix) of a broadcast ``(key, tokens,
    matrix)`` lookup table, unpacked once per Python worker and reused by
    later batches."""
    key, tokens, matrix = broadcast.value
    got = _LOOKUPS.get(key)
    if got is None:
        while len(_LOOKUPS) >= _MAX_LOOKUPS:
            _LOOKUPS.pop(next(iter(_LOOKUPS)))
        got = ({t: i for i, t in enumerate(tokens)}, matrix)
        _LOOKUPS[key] = got
    return got


def greedy_cosine(pred: list[str], ref: list[str], index: dict[str, int],
                  matrix) -> tuple[float, float]:
    """BERTScore's (P, R) by greedy matching: the mean best cosine of each
    prediction token against the reference and of each reference token
    against the prediction.  Tokens without a vector are skipped; a side
    left without tokens scores (0, 0)."""
    ip = [index[t] for t in pred if t in index]
    ir = [index[t] for t in ref if t in index]
    if not ip or not ir:
        return 0.0, 0.0
    sim = matrix[ip] @ matrix[ir].T
    return float(sim.max(axis=1).mean()), float(sim.max(axis=0).mean())


def poisson_weights(keys: np.ndarray, resamples: int) -> np.ndarray:
    """A Poisson(1) draw for each key (row) and resample (column), fixed by the two."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.int64).view(np.uint64)[:, None] + (
            np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        x ^= x >> np.uint64(31)
    uniform = (x >> np.uint64(11)) * 2.0 ** -53
    # Chances of 0, 1, 2, ... summed up; past 20 they add nothing to a double.
    chances = np.exp(-1.0) / np.cumprod(np.maximum(np.arange(21.0), 1.0))
    return np.searchsorted(np.cumsum(chances)[:-1], uniform, side="right")


def resampled_sums(keys: np.ndarray, values: np.ndarray, resamples: int) -> np.ndarray:
    """Per resample, the summed weights of all rows and the weighted sum of each column."""
    ones = np.concatenate((np.ones((len(values), 1)), values), axis=1)
    total = np.zeros((resamples, ones.shape[1]))
    for at in range(0, len(keys), 256):
        total += poisson_weights(keys[at:at + 256], resamples).T.astype(float) @ ones[at:at + 256]
    return total
