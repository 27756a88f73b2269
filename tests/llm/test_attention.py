"""The attention network against plain loops and numeric gradients."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from arrecon.llm.attention import LEAD, PRIOR, WINDOW, Adam, Followers, Network, one_place, start_weights, triples_of, windows_of

CLASSES, END = 12, 11


@pytest.fixture(scope="module")
def texts():
    chance = np.random.default_rng(4)
    return [chance.integers(0, END, n) for n in (70, 1, 0, 24, 23, 300)]


def triples(texts):
    found = Counter()
    for text in texts:
        line = [END, END, *text.tolist(), END]
        found.update(zip(line, line[1:], line[2:]))
    return found


@pytest.fixture(scope="module")
def network(texts):
    cells, counts = np.unique(triples_of(texts, END), return_counts=True)
    pairs = np.bincount(cells % CLASSES**2, counts, CLASSES**2).reshape(CLASSES, CLASSES)
    chance = np.random.default_rng(5)
    weights = {name: w + chance.normal(0, 0.3, w.shape) for name, w in start_weights(CLASSES).items()}
    return Network(weights, Followers(pairs, np.full(CLASSES, 1 / CLASSES), cells, counts))


def test_triples(texts):
    cells, counts = np.unique(triples_of(texts, END), return_counts=True)
    want = {(a * CLASSES + b) * CLASSES + c: n for (a, b, c), n in triples(texts).items()}
    assert dict(zip(cells.tolist(), counts.tolist())) == want


def plain(network, found, line, at):
    """The chance of every class after position ``at`` of a window, one step after another."""
    w, last, before = network.w, line[at], min(line[at - 1], END)
    softmax = lambda x: np.exp(x) / np.exp(x).sum()
    one = np.array([sum(n for (_, b, c), n in found.items() if (b, c) == (last, k)) for k in range(CLASSES)]) + PRIOR / CLASSES
    one /= one.sum()
    two = np.array([found[before, last, k] for k in range(CLASSES)]) + PRIOR * one
    two /= two.sum()
    places = [j for j in range(at + 1) if line[j] < CLASSES]
    embed = w["embed"]
    query = embed[last] @ w["query"] / embed.shape[1] ** 0.5
    weight = softmax(np.array([query @ (embed[line[j]] @ w["key"]) + w["distance"][at - j] for j in places]))
    state = np.tanh(embed[last] @ w["self"] + sum(a * (embed[line[j]] @ w["value"]) for a, j in zip(weight, places)))
    copied = weight[-1] * one
    for a, j in zip(weight[:-1], places):
        copied[line[j + 1]] += a
    return softmax(state @ w["trust"] + w["lean"]) @ np.array([two, one, copied])


def test_chances_equal_a_plain_loop(network, texts):
    windows, counts = windows_of(texts, END, CLASSES)
    found, scored = triples(texts), network.log_chance(windows, part=4)
    assert (windows[:, LEAD + 1 :] < CLASSES).sum() == sum(len(t) + 1 for t in texts) and counts.sum() == len(windows)
    for line, row in zip(windows, scored):
        for at, value in zip(range(LEAD, WINDOW), row):
            if line[at + 1] < CLASSES:
                chances = plain(network, found, line, at)
                assert chances.sum() == pytest.approx(1)
                assert value == pytest.approx(np.log(chances[line[at + 1]]), abs=1e-4)
            else:
                assert value == 0


def test_gradients_equal_small_moves(network, texts):
    windows, _ = windows_of(texts, END, CLASSES)
    places = one_place(windows, CLASSES)

    def loss(weights):
        return -np.log(Network(weights, network.followers)._predict(windows, places, 1)[0]).sum()

    chance = np.random.default_rng(6)
    for name, slope in network.slopes(windows, places).items():
        way = chance.normal(0, 1, slope.shape)
        up, down = ({**network.w, name: network.w[name] + sign * 1e-3 * way} for sign in (1, -1))
        assert (slope * way).sum() == pytest.approx((loss(up) - loss(down)) / 2e-3, rel=0.01, abs=0.01), name


def test_learns_to_copy():
    """Each text repeats four random classes, which counts over all texts cannot tell."""
    texts = [np.tile(np.random.default_rng(i).permutation(END)[:4], 8) for i in range(400)]
    cells, counts = np.unique(triples_of(texts, END), return_counts=True)
    pairs = np.bincount(cells % CLASSES**2, counts, CLASSES**2).reshape(CLASSES, CLASSES)
    followers = Followers(pairs, np.full(CLASSES, 1 / CLASSES), cells, counts)
    windows, _ = windows_of(texts, END, CLASSES)
    adam = Adam(start_weights(CLASSES))
    before = Network(adam.w, followers).log_chance(windows).sum()
    for _ in range(40):
        adam.move({name: s / len(windows) for name, s in Network(adam.w, followers).slopes(windows, one_place(windows, CLASSES)).items()})
    assert Network(adam.w, followers).log_chance(windows).sum() > 0.7 * before
