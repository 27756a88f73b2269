"""A small causal self-attention network over token classes, in numpy.

One layer: every position attends to itself and the positions before it in its window.  What it
finds decides how far three opinions on the next class are trusted: what follows the last two
classes by count, what follows the last one, and what followed the positions attended to.
"""

from __future__ import annotations

import numpy as np

#: Positions of a window, and how many of them, the last ones, predict a token.
WINDOW, SCORED = 32, 24
LEAD = WINDOW - SCORED
#: Counts that the chances after two classes are drawn towards those after one with.
PRIOR = 5.0


class Table:
    """Looks up the counts of many 30-bit numbers at once; those not in it have none.

    A number has one slot on each level, and lies on the first one where it got that slot.
    """

    def __init__(self, cells: np.ndarray, counts: np.ndarray):
        self.levels = []
        cells, counts = cells.astype(np.uint32), counts.astype(np.float32)
        while len(cells):
            shift = np.uint32(32 - len(cells).bit_length() - 1)
            factor = np.uint32(2654435769 + 1013904242 * len(self.levels) & 0xFFFFFFFF | 1)
            slots, first = np.unique(cells * factor >> shift, return_index=True)
            held = np.full(1 << int(32 - shift), 0xFFFFFFFF, np.uint32), np.zeros(1 << int(32 - shift), np.float32)
            held[0][slots], held[1][slots] = cells[first], counts[first]
            self.levels.append((factor, shift, *held))
            cells, counts = np.delete(cells, first), np.delete(counts, first)

    def find(self, cells: np.ndarray) -> np.ndarray:
        cells, found = cells.astype(np.uint32), np.zeros(cells.shape, np.float32)
        for factor, shift, held, counts in self.levels:
            slots = cells * factor >> shift
            found += counts.take(slots) * (held.take(slots) == cells)
        return found


class Followers:
    """Chances of the next class by counts.

    ``pairs`` says how often each class followed each class, ``shares`` is each class's share of all,
    ``cells`` the counted triples of classes as one number each, and ``counts`` how often each was seen.
    """

    def __init__(self, pairs: np.ndarray, shares: np.ndarray, cells: np.ndarray, counts: np.ndarray):
        self.size = len(pairs)
        self.shares = (PRIOR * shares).astype(np.float32)
        self.pairs, self.after_one = pairs.astype(np.float32).ravel(), pairs.sum(axis=1).astype(np.float32)
        self.triples = Table(cells, counts)
        self.after_two = np.bincount(cells // self.size, counts, self.size**2).astype(np.float32)

    def chance(self, before: np.ndarray, last: np.ndarray, target: np.ndarray, counted: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The chance of ``target`` after two classes, and after the last alone.

        ``counted`` is 1 for texts that are in the counts themselves: each place is then left out of them.
        """
        context = before * self.size + last
        seen = self.triples.find(context * self.size + target)
        pair, after_one, after_two = self.pairs.take(last * self.size + target), self.after_one.take(last), self.after_two.take(context)
        if counted:
            pair, after_one, after_two = np.maximum(pair - 1, 0), np.maximum(after_one - 1, 0), after_two - (seen > 0)
            seen = np.maximum(seen - 1, 0)
        one = (pair + self.shares.take(target)) / (after_one + np.float32(PRIOR))
        return (seen + np.float32(PRIOR) * one) / (after_two + np.float32(PRIOR)), one


def start_weights(classes: int, width: int = 16) -> dict[str, np.ndarray]:
    """Weights that trust the counts after two classes most; class ``classes`` is padding."""
    chance = np.random.default_rng(3)
    weights = {"embed": chance.normal(0, 0.3, (classes + 1, width)), "distance": np.zeros(WINDOW)}
    weights |= {name: chance.normal(0, width**-0.5, (width, width)) for name in ("query", "key", "value", "self")}
    weights |= {"trust": np.zeros((width, 3)), "lean": np.array([2.0, 0.0, -2.0])}
    return {name: w.astype(np.float32) for name, w in weights.items()}


class Network:
    def __init__(self, weights: dict[str, np.ndarray], followers: Followers):
        self.w, self.followers = weights, followers
        embed = weights["embed"]
        self.padding = len(embed) - 1
        self.query = embed @ weights["query"] * np.float32(embed.shape[1] ** -0.5)
        self.key, self.value, self.own = (embed @ weights[name] for name in ("key", "value", "self"))
        self.hidden = np.zeros(len(embed), np.float32)
        self.hidden[-1] = -1e9  # nothing attends to padding

    def _predict(self, windows: np.ndarray, places: np.ndarray, counted: int = 0):
        """Chances of the classes after ``places``, a row of them for each window or one row for all."""
        row, seen = np.arange(len(windows))[:, None], windows[:, :-1]
        last, before, target = windows[row, places], windows[row, places - 1], windows[row, places + 1]
        real = target < self.padding
        target = np.where(real, target, 0)
        end = self.padding - 1  # a text begins after an end
        two, one = self.followers.chance(np.minimum(before, end), np.minimum(last, end), target, counted)

        distance = places[:, :, None] - np.arange(WINDOW)
        query, key, value = self.query.take(last, axis=0), self.key.take(seen, axis=0), self.value.take(seen, axis=0)
        weight = query @ np.ascontiguousarray(key.transpose(0, 2, 1))
        np.clip(weight, -40, 40, out=weight)
        weight += np.where(distance < 0, np.float32(-1e9), self.w["distance"][np.maximum(distance, 0)])
        if seen[:, 0].max(initial=0) == self.padding or not real.all():
            weight += self.hidden[seen][:, None, :]
        np.exp(weight, out=weight)
        weight /= weight @ np.ones((WINDOW, 1), weight.dtype)
        state = np.tanh(self.own.take(last, axis=0) + weight @ value)

        # a position votes for the class that came after it; the last one, which has none yet, by counts
        same = np.flatnonzero(windows[:, None, 1:].astype(np.int16) == target[:, :, None].astype(np.int16))
        copied = np.bincount(same // WINDOW, weight.ravel().take(same), target.size).reshape(target.shape)
        own = (np.arange(target.size).reshape(target.shape) * WINDOW + places).ravel()
        copied += weight.ravel().take(own).reshape(target.shape) * (one - real)
        opinions = np.stack([two, one, copied.astype(np.float32)], axis=2)
        trust = np.exp(state @ self.w["trust"] + self.w["lean"])
        trust /= trust @ np.ones((3, 1), trust.dtype)
        chance = np.where(real, np.einsum("nqo,nqo->nq", trust, opinions), 1)
        return chance, real, (last, seen, distance, query, key, value, weight, state, same, own, opinions, trust)

    def log_chance(self, windows: np.ndarray, part: int = 128) -> np.ndarray:
        """The natural log of the chance of each window's last ``SCORED`` classes; 0 for padding."""
        places = np.arange(LEAD, WINDOW)[None]
        parts = [np.log(self._predict(windows[i : i + part], places)[0]) for i in range(0, len(windows), part)]
        return np.concatenate(parts) if parts else np.zeros((0, SCORED))

    def slopes(self, windows: np.ndarray, places: np.ndarray, counted: int = 1) -> dict[str, np.ndarray]:
        """The gradient of the summed loss of the classes after ``places``, for some hundred windows."""
        chance, real, (last, seen, distance, query, key, value, weight, state, same, own, opinions, trust) = self._predict(windows, places, counted)
        width, count = state.shape[2], self.padding + 1
        error = trust * (1 - opinions / chance[:, :, None]) * real[:, :, None]
        out = {"trust": np.einsum("nqw,nqo->wo", state, error), "lean": error.sum(axis=(0, 1))}
        inner = error @ self.w["trust"].T * (1 - state * state)
        toward = inner @ value.transpose(0, 2, 1)
        copying = (trust[:, :, 2] / chance * real).ravel()
        toward.ravel()[same] -= copying[same // WINDOW]
        toward.ravel()[own] -= copying * (opinions[:, :, 1] - 1).ravel()
        toward = weight * (toward - (weight * toward).sum(axis=2, keepdims=True))
        out["distance"] = np.bincount(np.maximum(np.broadcast_to(distance, toward.shape), 0).ravel(), toward.ravel(), WINDOW)

        def by_class(classes: np.ndarray, slope: np.ndarray) -> np.ndarray:
            cells = classes.reshape(-1, 1) * width + np.arange(width)
            return np.bincount(cells.ravel(), slope.ravel(), count * width).reshape(count, width)

        def spread(share: np.ndarray, rows: np.ndarray) -> np.ndarray:
            """Each place's row, given to the classes it attends to by its share in them."""
            return by_class(seen, share.transpose(0, 2, 1) @ rows)

        tables = {
            "self": by_class(last, inner),
            "value": spread(weight, inner),
            "query": by_class(last, toward @ key) * width**-0.5,
            "key": spread(toward, query),
        }
        out["embed"] = sum(slope @ self.w[name].T for name, slope in tables.items())
        return out | {name: self.w["embed"].T @ slope for name, slope in tables.items()}


class Adam:
    """Moves weights against their gradients, each by a step of about ``rate``."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float = 0.05):
        self.w, self.rate, self.step = weights, rate, 0
        self.mean = {name: np.zeros(w.shape) for name, w in weights.items()}
        self.square = {name: np.zeros(w.shape) for name, w in weights.items()}

    def move(self, slopes: dict[str, np.ndarray]) -> None:
        self.step += 1
        for name, slope in slopes.items():
            self.mean[name] += 0.2 * (slope - self.mean[name])
            self.square[name] += 0.1 * (slope * slope - self.square[name])
            size = np.sqrt(self.square[name] / (1 - 0.9**self.step)) + 1e-6
            self.w[name] = (self.w[name] - self.rate * self.mean[name] / (1 - 0.8**self.step) / size).astype(np.float32)


def windows_of(texts: list[np.ndarray], end: int, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into overlapping windows of WINDOW + 1 classes that predict every token once.

    Each text is led by ``end`` and closed by it.  Returns the windows and how many each text has;
    what a last window has left over is padding.
    """
    counts = np.array([-(-(len(t) + 1) // SCORED) for t in texts], np.int64)
    rows = []
    for classes, count in zip(texts, counts):
        line = np.full(LEAD + count * SCORED + 1, padding, np.int64)
        line[LEAD] = end
        line[LEAD + 1 : LEAD + 1 + len(classes)] = classes
        line[LEAD + 1 + len(classes)] = end
        rows.append(np.lib.stride_tricks.sliding_window_view(line, WINDOW + 1)[::SCORED])
    return np.concatenate(rows), counts


def one_place(windows: np.ndarray, padding: int) -> np.ndarray:
    """One position of each window to learn from, which depends on its content alone."""
    real = (windows[:, LEAD + 1 :] < padding).sum(axis=1)
    return (LEAD + (windows * np.arange(1, WINDOW + 2)).sum(axis=1) % real)[:, None]


def triples_of(texts: list[np.ndarray], end: int) -> np.ndarray:
    """All runs of three classes as one number each; a text is led by two ends and closed by one."""
    size = end + 1
    bounds = np.cumsum([0, *map(len, texts)])
    line = np.insert(np.concatenate(texts).astype(np.int64), np.concatenate([bounds[:-1], bounds[:-1], bounds[1:]]), end)
    cells = (line[:-2] * size + line[1:-1]) * size + line[2:]
    target = np.ones(len(line), bool)
    starts = bounds[:-1] + 3 * np.arange(len(texts))
    target[starts], target[starts + 1] = False, False
    return cells[target[2:]]
