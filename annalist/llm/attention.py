"""A small causal self-attention model over symbols, trained and applied in numpy.

The next symbol is predicted from the current one, by a table of log-probabilities, and from
the symbols before it, by one attention head with a learned weight for every distance.
Symbols come in groups of equal size: the group is predicted first, then the symbol in it,
which takes far fewer outputs than choosing among all symbols at once.
Texts are cut into blocks of ``BLOCK`` symbols.  Each block attends to itself and to the
block before it: windows of two blocks overlap by half, and every symbol is scored once.
"""

from __future__ import annotations

import numpy as np

BLOCK, SIZE = 16, 16
#: Score of what must not be attended to.
_NEVER = -1e4


def new_weights(symbols: int, group: int = 1, seed: int = 5) -> dict[str, np.ndarray]:
    """Untrained weights for ``symbols`` symbols in groups of ``group``: the context has no effect yet."""
    rng = np.random.default_rng(seed)
    table = lambda: rng.normal(0, 0.3, (symbols, SIZE)).astype(np.float32)
    return {"query": table(), "key": table(), "value": table(), "distance": np.zeros(2 * BLOCK, np.float32),
            "output": np.zeros((SIZE, symbols // group), np.float32),
            "member": np.zeros((symbols // group, SIZE, group), np.float32)}


def windows(symbols: np.ndarray, lengths: np.ndarray, none: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of texts that follow each other in ``symbols``, with the block before each, and the symbols' places.

    ``none`` fills the last block of a text and stands before its first.
    """
    blocks = -(-lengths // BLOCK)
    first = np.cumsum(blocks) - blocks
    places = np.arange(len(symbols)) + np.repeat(first * BLOCK - (np.cumsum(lengths) - lengths), lengths)
    own = np.full(blocks.sum() * BLOCK, none, np.int32)
    own[places] = symbols
    own = own.reshape(-1, BLOCK)
    before = np.roll(own, 1, 0)
    before[first] = none
    return own, np.concatenate([before, own], 1), places


def _attend(weights: dict[str, np.ndarray], own: np.ndarray, seen: np.ndarray):
    """Attention of every symbol of ``own`` to itself and the symbols before it in ``seen``."""
    none = len(weights["query"])
    past = np.arange(BLOCK)[:, None] + BLOCK - np.arange(2 * BLOCK)
    bias = np.where(past >= 0, weights["distance"][np.maximum(past, 0)], np.float32(_NEVER))
    pad = lambda table: np.vstack([table, np.zeros((1, SIZE), np.float32)])
    query, key, value = pad(weights["query"])[own], pad(weights["key"])[seen], pad(weights["value"])[seen]
    scores = query @ key.transpose(0, 2, 1)
    scores *= np.float32(SIZE ** -0.5)
    scores += bias
    scores += np.where(seen == none, np.float32(_NEVER), np.float32(0))[:, None, :]
    # Only filling has nothing to attend to; its result is never used.
    share = np.exp(np.minimum(scores, 30), out=scores)
    share /= np.maximum(share.sum(2, keepdims=True), 1e-30)
    return query, key, value, share, past


def next_symbols(weights: dict[str, np.ndarray], follows: np.ndarray, own: np.ndarray, seen: np.ndarray,
                 mixed: np.ndarray | None = None) -> np.ndarray:
    """Unnormalised probabilities of every group (of one symbol or more) to come next, per symbol of ``own``.

    ``mixed`` is what attention made of the context, if that is known already.
    """
    if mixed is None:
        _, _, value, share, _ = _attend(weights, own, seen)
        mixed = (share @ value).reshape(-1, SIZE)
    likely = mixed @ weights["output"]
    likely += np.take(follows, own.ravel(), 0, mode="clip")
    return np.exp(likely, out=likely)


def group_follows(follows: np.ndarray, group: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-probabilities of each group after each symbol, and of the members of each group (by group first)."""
    members = follows.reshape(len(follows), -1, group)
    return np.log(np.exp(members).sum(2)), np.ascontiguousarray(members.transpose(1, 0, 2))


def _by_group(targets: np.ndarray, group: int, groups: int):
    """Places of ``targets`` in each group that occurs; negative targets have none."""
    of = np.where(targets < 0, groups, targets // group).astype(np.int16)
    order = np.argsort(of, kind="stable")
    ends = np.cumsum(np.bincount(of, minlength=groups + 1)).tolist()
    return [(g, order[start:end]) for g, (start, end) in enumerate(zip([0, *ends], ends[:groups])) if end > start]


def score(weights: dict[str, np.ndarray], follows: tuple[np.ndarray, np.ndarray], own: np.ndarray, seen: np.ndarray,
          targets: np.ndarray) -> np.ndarray:
    """Log-probabilities of the ``targets`` (-1: none, which gives no useful result).

    ``follows`` comes from :func:`group_follows`.
    """
    groups, members = follows
    _, _, value, share, _ = _attend(weights, own, seen)
    mixed, current = (share @ value).reshape(-1, SIZE), np.minimum(own.ravel(), members.shape[1] - 1)
    likely = next_symbols(weights, groups, own, seen, mixed)
    chance, size = np.ones(len(mixed), np.float32), members.shape[2]
    for g, at in _by_group(targets, size, len(members)):
        inner = np.exp(mixed[at] @ weights["member"][g] + members[g][current[at]])
        chance[at] = likely[at, g] * inner[np.arange(len(at)), targets[at] - g * size] / inner.sum(1)
    return np.log(chance / likely.sum(1))


class Trainer:
    """Trains ``weights`` with the Adam method, on as many portions of texts as there are.

    ``follows`` holds the log-probability of each symbol after each other one, or has one row
    if it is the same after all.
    """

    def __init__(self, weights: dict[str, np.ndarray], follows: np.ndarray, *, rate: float = 0.01, batch: int = 256, seed: int = 3):
        self.weights = {name: w.copy() for name, w in weights.items()}
        self._means, self._squares = ({name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2))
        self._follows = group_follows(follows, weights["member"].shape[2])
        self._rate, self._batch, self._step, self._rng = rate, batch, 0, np.random.default_rng(seed)

    def learn(self, symbols: np.ndarray, lengths: np.ndarray, targets: np.ndarray) -> None:
        """One pass over texts (see :func:`windows`); ``targets`` are the symbols to predict."""
        own, seen, places = windows(symbols, lengths, len(self.weights["query"]))
        target = np.full(own.size, -1)
        target[places] = targets
        target = target.reshape(own.shape)
        order = self._rng.permutation(len(own))
        for start in range(0, len(order), self._batch):
            at = order[start:start + self._batch]
            self._move(self._slopes(own[at], seen[at], target[at].ravel()))

    def _slopes(self, own: np.ndarray, seen: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        weights, (groups, members) = self.weights, self._follows
        none, size = len(weights["query"]), members.shape[2]
        query, key, value, share, past = _attend(weights, own, seen)
        mixed, current = (share @ value).reshape(-1, SIZE), np.minimum(own.ravel(), members.shape[1] - 1)
        wrong = next_symbols(weights, groups, own, seen, mixed)
        wrong /= wrong.sum(1, keepdims=True)
        used = np.flatnonzero(target >= 0)
        wrong[used, target[used] // size] -= 1
        wrong[target < 0] = 0
        wrong /= max(len(used), 1)
        pull, member = wrong @ weights["output"].T, np.zeros_like(weights["member"])
        for g, at in _by_group(target, size, len(members)) if size > 1 else ():
            inner = np.exp(mixed[at] @ weights["member"][g] + members[g][current[at]])
            inner /= inner.sum(1, keepdims=True)
            inner[np.arange(len(at)), target[at] - g * size] -= 1
            inner /= len(used)
            member[g] = mixed[at].T @ inner
            pull[at] += inner @ weights["member"][g].T
        pull = pull.reshape(-1, BLOCK, SIZE)
        gain = pull @ value.transpose(0, 2, 1)
        gain -= np.einsum("bij,bij->bi", share, gain)[:, :, None]
        gain *= share
        scale = np.float32(SIZE ** -0.5)

        def gathered(symbols, rows):
            order = np.argsort(symbols.ravel().astype(np.int16), kind="stable")
            found, first = np.unique(symbols.ravel()[order], return_index=True)
            sums = np.zeros((none + 1, rows.shape[-1]), np.float32)
            sums[found] = np.add.reduceat(rows.reshape(-1, rows.shape[-1])[order], first)
            return sums[:-1]

        context = gathered(seen, np.concatenate([gain.transpose(0, 2, 1) @ query * scale, share.transpose(0, 2, 1) @ pull], 2))
        return {"query": gathered(own, gain @ key * scale), "key": context[:, :SIZE], "value": context[:, SIZE:],
                "output": mixed.T @ wrong, "member": member,
                "distance": np.bincount(np.maximum(past, 0).ravel(), (gain.sum(0) * (past >= 0)).ravel(), 2 * BLOCK)}

    def _move(self, slopes: dict[str, np.ndarray]) -> None:
        self._step += 1
        for name, slope in slopes.items():
            self._means[name] = 0.9 * self._means[name] + 0.1 * slope
            self._squares[name] = 0.99 * self._squares[name] + 0.01 * slope ** 2
            move = self._means[name] / (1 - 0.9 ** self._step) / (np.sqrt(self._squares[name] / (1 - 0.99 ** self._step)) + 1e-8)
            self.weights[name] -= (self._rate * move).astype(np.float32)
