"""A small causal self-attention model over subword ids, run in numpy.

Its gradient is a sum over windows of text, so parts of a corpus can be worked
on apart and added up before each training step.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from hexledger.functions.shipping import ship_by_value

#: Tokens scored in each window, after as many that are context only.
STRIDE = 16
WIDTH, HIDDEN = 8, 16

#: Windows worked on at once.
BATCH = 2048

#: Hidden values stay within 0 and this.
HIGHEST = np.float32(6)


@dataclass
class AttentionModel:
    """Weights for every subword seen in training.

    A subword's probability is that of its class, times its own within the
    class. This sums to one over single subwords without scoring all of them
    for each token. Classes are runs of subwords of like frequency.
    """

    weights: dict[str, np.ndarray]
    row: np.ndarray  #: place of each vocabulary subword by falling frequency; those not seen share the last
    cuts: np.ndarray  #: where each class begins, and the end of the last
    unseen: float  #: probability left for all subwords that were not seen
    word_ends: np.ndarray  #: log probability that a word goes on after each vocabulary subword, and that it ends

    def all_weights(self) -> np.ndarray:
        """All weights in a row."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def set_weights(self, values: np.ndarray) -> None:
        parts = np.split(values, np.cumsum([w.size for w in self.weights.values()])[:-1])
        self.weights = {k: part.reshape(w.shape).copy() for (k, w), part in zip(self.weights.items(), parts, strict=True)}

    def copy(self) -> AttentionModel:
        """A model whose weights can be changed apart from these."""
        return replace(self, weights={k: w.copy() for k, w in self.weights.items()})

    def log_probs(self, tokens: np.ndarray, part: np.ndarray, end: int) -> np.ndarray:
        """Natural log probability of each token after those before it in the same part.

        Every part is laid out in windows of its own, so a text scores the
        same whatever is next to it.
        """
        seen = len(self.weights["out"])
        rows = self.row[tokens]
        out = np.full(len(tokens), np.log(self.unseen / max((self.row == seen).sum(), 1)))
        if not seen:
            return out
        inputs, targets, first, place = windows(rows, part, self.row[end])
        # What a token contributes depends on its id alone, so it is looked up.
        table = _project(self.weights, self.weights["embed"])
        found = np.zeros(targets.size, dtype=np.float32)
        scored = np.zeros(targets.size, dtype=bool)
        scored[place] = rows < seen
        for at in range(0, len(inputs), BATCH):
            some, span = inputs[at:at + BATCH], slice(at * STRIDE, (at + BATCH) * STRIDE)
            looked = {k: v.take(some if k in ("key", "value") else some[:, STRIDE:], 0) for k, v in table.items()}
            hidden = _forward(self.weights, looked, first[at:at + BATCH])["hidden"].reshape(-1, HIDDEN)
            found[span] = _outcomes(self.weights, self.cuts, hidden, targets[at:at + BATCH].ravel(), scored[span])[0]
        return np.where(rows < seen, found[place] + np.log1p(-self.unseen), out)

    def gradient(self, tokens: np.ndarray, part: np.ndarray, end: int, learned: np.ndarray) -> np.ndarray:
        """Summed gradient of the learned tokens' negative log probabilities, for all weights in a row.

        Tokens not ``learned`` are context only. All tokens must have been counted when the model was made.
        """
        inputs, targets, first, place = windows(self.row[tokens], part, self.row[end])
        scored = np.zeros(targets.size, dtype=bool)
        scored[place[learned]] = True
        total = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for at in range(0, len(inputs), BATCH):
            _add_gradient(total, self.weights, self.cuts, inputs[at:at + BATCH], first[at:at + BATCH],
                          targets[at:at + BATCH].ravel(), scored[at * STRIDE:(at + BATCH) * STRIDE])
        return np.concatenate([g.ravel() for g in total.values()])


def windows(tokens: np.ndarray, part: np.ndarray, end: int):
    """Overlapping windows in which each token is a target once.

    Returns the input tokens (``STRIDE`` of context, then those before each
    target), the targets, which windows begin a part and so have no context,
    and each token's place among the targets.
    """
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    length = np.diff(starts, append=len(tokens))
    padded = -(-length // STRIDE) * STRIDE
    begin = np.cumsum(padded) - padded
    place = np.arange(len(tokens)) + np.repeat(begin - starts, length)
    targets = np.full(padded.sum(), end, dtype=tokens.dtype)
    targets[place] = tokens
    inputs = np.concatenate([[end], targets[:-1]]).astype(tokens.dtype)
    inputs[begin] = end
    inputs = inputs.reshape(-1, STRIDE)
    before = np.concatenate([inputs[:1], inputs[:-1]])
    first = np.zeros(len(inputs), dtype=bool)
    first[begin // STRIDE] = True
    return np.concatenate([before, inputs], 1), targets.reshape(-1, STRIDE), first, place


def _project(w: dict[str, np.ndarray], x: np.ndarray) -> dict[str, np.ndarray]:
    """Keys, values and queries of embedded tokens, and what they pass on themselves."""
    return {"key": x @ w["key"], "value": x @ w["value"], "query": x @ w["query"], "own": x @ w["mix"][:WIDTH]}


def _forward(w: dict[str, np.ndarray], x: dict[str, np.ndarray], first: np.ndarray) -> dict[str, np.ndarray]:
    # Targets see their own input and what lies before it, weighed by distance.
    lag = np.arange(STRIDE)[:, None] + STRIDE - np.arange(2 * STRIDE)[None, :]
    match = x["query"] @ x["key"].transpose(0, 2, 1)
    match += np.where(lag >= 0, w["lag"][np.maximum(lag, 0)], np.float32(-1e9))
    match[first, :, :STRIDE] = -1e9
    attend = np.exp(np.minimum(match, 60, out=match), out=match)
    attend /= attend @ np.ones((2 * STRIDE, 1), np.float32)
    context = attend @ x["value"]
    hidden = np.clip(x["own"] + context @ w["mix"][WIDTH:] + w["mix_bias"], 0, HIGHEST)
    return {"lag": lag, "attend": attend, "context": context, "hidden": hidden}


def _softmax(scores: np.ndarray, at: tuple[np.ndarray, np.ndarray], shares: bool) -> np.ndarray:
    """Log share of the places ``at`` after softmax; with ``shares``, all shares take the place of the scores.

    Scores stay within a range whose powers can be added up as they are.
    """
    np.clip(scores, -60, 60, out=scores)
    chosen = scores[at]
    np.exp(scores, out=scores)
    total = scores @ np.ones((scores.shape[1], 1), np.float32)
    if shares:
        scores /= total
    return chosen - np.log(total[:, 0])


def _outcomes(w: dict[str, np.ndarray], cuts: np.ndarray, hidden: np.ndarray, targets: np.ndarray,
              scored: np.ndarray, total: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probabilities of the scored targets (0 for others).

    With ``total``, also adds the gradient of the output weights to it and
    returns that of the hidden values.
    """
    of = np.repeat(np.arange(len(cuts) - 1, dtype=np.int16), np.diff(cuts))
    order = np.flatnonzero(scored)
    order = order[np.argsort(of[targets[order]], kind="stable")]
    target, h = targets[order], hidden[order]
    group = of[target]
    each = np.arange(len(order))
    p = h @ w["class"].T
    p += w["class_bias"]
    chosen = _softmax(p, (each, group), total is not None)
    back = None
    if total is not None:
        p[each, group] -= 1
        total["class"] += p.T @ h
        total["class_bias"] += p.sum(0)
        back = p @ w["class"]
    edges = np.searchsorted(group, np.arange(len(cuts)))
    for k in np.flatnonzero((np.diff(edges) > 0) & (np.diff(cuts) > 1)):
        rows, own = slice(edges[k], edges[k + 1]), slice(cuts[k], cuts[k + 1])
        p = h[rows] @ w["out"][own].T
        p += w["out_bias"][own]
        at = (each[:len(p)], target[rows] - cuts[k])
        chosen[rows] += _softmax(p, at, total is not None)
        if total is not None:
            p[at] -= 1
            total["out"][own] += p.T @ h[rows]
            total["out_bias"][own] += p.sum(0)
            back[rows] += p @ w["out"][own]
    found = np.zeros(len(targets), np.float32)
    found[order] = chosen
    if total is None:
        return found, None
    to_hidden = np.zeros_like(hidden)
    to_hidden[order] = back
    return found, to_hidden


def _add_gradient(total: dict[str, np.ndarray], w: dict[str, np.ndarray], cuts: np.ndarray, inputs: np.ndarray,
                  first: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> None:
    embedded = w["embed"][inputs]
    x = _project(w, embedded) | {"late": embedded[:, STRIDE:]}
    x |= {"query": x["query"][:, STRIDE:], "own": x["own"][:, STRIDE:]}
    f = _forward(w, x, first)
    flat = lambda a: a.reshape(-1, a.shape[-1])
    hidden = _outcomes(w, cuts, flat(f["hidden"]), targets, scored, total)[1].reshape(f["hidden"].shape)
    hidden *= (f["hidden"] > 0) & (f["hidden"] < HIGHEST)
    total["mix"][:WIDTH] += flat(x["late"]).T @ flat(hidden)
    total["mix"][WIDTH:] += flat(f["context"]).T @ flat(hidden)
    total["mix_bias"] += flat(hidden).sum(0)
    context = hidden @ w["mix"][WIDTH:].T
    value = f["attend"].transpose(0, 2, 1) @ context
    match = context @ x["value"].transpose(0, 2, 1)
    match -= (context * f["context"]).sum(2, keepdims=True)
    match *= f["attend"]
    query, key = match @ x["key"], match.transpose(0, 2, 1) @ x["query"]
    total["lag"] += np.bincount(np.maximum(f["lag"], 0).ravel(), (match.sum(0) * (f["lag"] >= 0)).ravel(),
                                2 * STRIDE).astype(np.float32)
    total["key"] += flat(embedded).T @ flat(key)
    total["value"] += flat(embedded).T @ flat(value)
    total["query"] += flat(x["late"]).T @ flat(query)
    back = key @ w["key"].T + value @ w["value"].T
    back[:, STRIDE:] += hidden @ w["mix"][:WIDTH].T + query @ w["query"].T
    for column, values in enumerate(flat(back).T):
        total["embed"][:, column] += np.bincount(inputs.ravel(), values, len(w["embed"])).astype(np.float32)


def untrained(within: np.ndarray, last: np.ndarray, *, seed: int = 11) -> AttentionModel:
    """A model that gives every subword its frequency, whatever is before it.

    ``within`` and ``last`` count each vocabulary subword before the end of a
    word and at it.
    """
    counts = within + last
    order = np.argsort(-counts, kind="stable")
    seen = int((counts > 0).sum())
    row = np.full(len(counts), seen, dtype=np.int32)
    row[order[:seen]] = np.arange(seen)
    n = counts[order[:seen]].astype(float)
    # Classes have like shares of the text, so the frequent ones, met most often, are small.
    place = np.floor((np.cumsum(n) - n) / max(n.sum(), 1) * np.ceil(np.sqrt(seen)))
    cuts = np.append(np.flatnonzero(np.diff(place, prepend=-1)), seen)
    rng = np.random.default_rng(seed)
    random = lambda *shape: (rng.standard_normal(shape) * shape[0] ** -0.5).astype(np.float32)
    share = np.add.reduceat(n, cuts[:-1]) if seen else n
    weights = {"embed": (0.3 * rng.standard_normal((seen + 1, WIDTH))).astype(np.float32),
               "key": random(WIDTH, WIDTH), "value": random(WIDTH, WIDTH), "query": random(WIDTH, WIDTH),
               "lag": np.zeros(2 * STRIDE, np.float32), "mix": random(2 * WIDTH, HIDDEN),
               "mix_bias": np.full(HIDDEN, 0.5, np.float32),
               "class": np.zeros((len(share), HIDDEN), np.float32),
               "class_bias": np.log(share / max(n.sum(), 1)).astype(np.float32),
               "out": np.zeros((seen, HIDDEN), np.float32), "out_bias": np.log(n / max(n.sum(), 1)).astype(np.float32)}
    return AttentionModel(weights, row, cuts, 1 / (1 + n.sum()), np.log((np.stack([within, last]) + 0.5) / (counts + 1)))


class Steps:
    """Adam steps that change a model's weights by summed gradients."""

    def __init__(self, model: AttentionModel, rate: float):
        self.weights, self.rate, self.done = model.weights, np.float32(rate), 0
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))

    def take(self, gradient: np.ndarray, tokens: int) -> None:
        """Change the weights by the gradient summed over so many tokens."""
        self.done += 1
        parts = np.split(gradient / np.float32(tokens), np.cumsum([w.size for w in self.weights.values()])[:-1])
        late, slow = np.float32(1 / (1 - 0.9**self.done)), np.float32(1 / (1 - 0.98**self.done))
        for (k, w), g in zip(self.weights.items(), parts, strict=True):
            g = g.reshape(w.shape)
            self.mean[k] += np.float32(0.1) * (g - self.mean[k])
            self.square[k] += np.float32(0.02) * (g * g - self.square[k])
            w -= self.rate * late * self.mean[k] / (np.sqrt(slow * self.square[k]) + np.float32(1e-8))


ship_by_value(__name__)
