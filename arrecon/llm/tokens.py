"""Token ids of many texts at once, the same as the tokenizer gives, each distinct word encoded once."""

from __future__ import annotations

import functools
import itertools
import os
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words remembered before the less used of them are forgotten, which bounds a task's memory.
MOST_WORDS = 600_000
#: New words given to the tokenizer as one text, and texts given to it at once, whose encodings take far more room than ids.
TOGETHER, AT_ONCE = 64, 256

_LETTER = np.zeros(256, bool)
_LETTER[list((string.ascii_letters + string.digits).encode())] = True


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_range(tokenizer: Tokenizer | str) -> tuple[int, str]:
    """How many ids a tokenizer has, and the smallest type of number that holds one."""
    tokenizer = Tokenizer.from_file(tokenizer) if isinstance(tokenizer, str) else tokenizer
    size = max(tokenizer.get_vocab().values()) + 1
    return size, "<u2" if size <= 1 << 16 else "<u4"


def _gathered(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Stretches of ``ids``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return ids[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer by way of a table of space-led words.

    The tokenizer is told to use one thread, as a task has one core, unless TOKENIZERS_PARALLELISM says
    otherwise: the memory of its threads would grow from task to task.

    Such a tokenizer never merges across the start of a word that follows a space, so the ids of
    a text are those of its words, one after another.  Texts where a space stands among other white
    space, or that hold one of the tokenizer's special tokens, are given to the tokenizer whole.

    ``counts`` keeps what ``known`` says of each numbered word, else 0.
    """

    def __init__(self, path: str, known: dict[str, int] | None = None, most: int = MOST_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.known, self.most = known or {}, most
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self.leads = np.zeros(self.size, bool)  # ids that start with a space
        self.leads[[i for word, i in vocabulary.items() if word.startswith("Ġ")]] = True
        self.numbers: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.odd = np.zeros(0, bool)
        self.counts = np.zeros(0, np.int64)
        self.used = np.zeros(0, np.int32)  # in how many calls, since words were last forgotten

    def _forget(self) -> None:
        """Keep the most used words, half of ``most``, and number them anew."""
        keep = np.sort(np.argsort(-self.used, kind="stable")[: self.most // 2])
        words = list(self.numbers)
        self.numbers = {words[k]: number for number, k in enumerate(keep.tolist())}
        self.ids, self.lengths = self.spell(keep)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.odd, self.counts, self.used = self.odd[keep], self.counts[keep], np.zeros(len(keep), np.int32)

    def whole(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The tokenizer's own ids of each text."""
        found = []
        for i in range(0, len(texts), AT_ONCE):
            some = self.tokenizer.encode_batch_fast(list(texts[i : i + AT_ONCE]), add_special_tokens=False)
            found += [np.array(x.ids, np.int32) for x in some]
        return found

    def number(self, words: Sequence[str] | pa.Array) -> np.ndarray:
        """A number for each word, valid until the next call; its ids are those of a space and the word.

        Arrow tells the different words apart, so each is looked up once a call.
        """
        if len(self.numbers) > self.most:
            self._forget()
        coded = pa.array(words, pa.large_string()).dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = np.fromiter(map(self.numbers.get, words, itertools.repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(numbers < 0)
        if len(unknown):
            new = [words[i] for i in unknown.tolist()]
            odd = np.array([not w or w[0].isspace() for w in new])
            together = " ".join(new)
            for special in self.special:
                if special in together:
                    odd |= [special in w for w in new]
            plain = [w for w, o in zip(new, odd) if not o] if odd.any() else new
            rows = [" " + " ".join(plain[i : i + TOGETHER]) for i in range(0, len(plain), TOGETHER)]
            ids = np.concatenate([np.zeros(0, np.int32), *self.whole(rows)])
            starts = np.flatnonzero(self.leads[ids])
            if len(starts) != len(plain):
                each = self.whole([" " + w for w in plain])
                ids, starts = np.concatenate(each), np.cumsum([0, *map(len, each[:-1])])
            each = self.whole([" " + w for w, o in zip(new, odd) if o]) if odd.any() else []
            at, length = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64)
            at[~odd], length[~odd] = starts + len(self.ids), np.diff(np.append(starts, len(ids)))
            length[odd] = [len(x) for x in each]
            at[odd] = len(self.ids) + len(ids) + np.cumsum(length[odd]) - length[odd]
            ids = np.concatenate([ids, *each])
            numbers[unknown] = np.arange(len(self.numbers), len(self.numbers) + len(new))
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            self.ids = np.concatenate([self.ids, ids])
            self.starts, self.lengths = np.concatenate([self.starts, at]), np.concatenate([self.lengths, length])
            self.odd = np.concatenate([self.odd, odd])
            counts = np.fromiter(map(self.known.get, new, itertools.repeat(0)), np.int64, len(new)) if self.known else np.zeros(len(new), np.int64)
            self.counts = np.concatenate([self.counts, counts])
            self.used = np.append(self.used, np.zeros(len(new), np.int32))
        self.used[numbers] += 1
        return numbers[coded.indices.to_numpy()]

    def spell(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of numbered words one after another, and how many each has."""
        lengths = self.lengths[numbers]
        return _gathered(self.ids, self.starts[numbers], lengths), lengths

    def _without_marks(self, words: pa.LargeStringArray) -> tuple[pa.Array, pa.Array]:
        """Words less the punctuation behind their last ASCII letter or digit, and that punctuation.

        The tokenizer never merges the two, so a word is encoded once for all the marks that follow it.
        """
        _, offsets, data = words.buffers()
        edges = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
        signs = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        text = signs[edges[0] : edges[-1]].tobytes()
        ends = edges[1:].copy()
        if not any(special.encode() in text for special in self.special):
            bare = edges[:-1] + pc.binary_length(pc.utf8_rtrim(words, string.punctuation)).to_numpy()
            cut = np.flatnonzero((bare < ends) & (bare > edges[:-1]))
            cut = cut[_LETTER[signs[bare[cut] - 1]]]
            ends[cut] = bare[cut]
        both = np.append(np.column_stack([edges[:-1], ends]).ravel(), edges[-1])
        both = pa.LargeStringArray.from_buffers(2 * len(words), pa.py_buffer(both), data)
        places = np.arange(0, 2 * len(words), 2)
        return both.take(pa.array(places)), both.take(pa.array(places + 1))

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of each text."""
        parts = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        bounds = parts.offsets.to_numpy()
        follows = np.ones(len(parts.values), bool)  # words that a space leads
        follows[bounds[:-1]] = False
        heads = self.whole(parts.values.take(pa.array(bounds[:-1])).to_pylist())
        counts = np.diff(bounds) - 1
        words = parts.values.filter(pa.array(follows)).dictionary_encode()
        bare, marks = self._without_marks(words.dictionary)
        numbers, marks = self.number(bare), marks.dictionary_encode()
        behind = self.whole(marks.dictionary.to_pylist())
        sizes = np.array([len(x) for x in behind], np.int64)
        mark = marks.indices.to_numpy()
        pairs = np.column_stack([self.lengths[numbers], sizes[mark]])
        starts = np.column_stack([self.starts[numbers], (len(self.ids) + np.cumsum(sizes) - sizes)[mark]])
        ids = _gathered(np.concatenate([self.ids, *behind]), starts.ravel(), pairs.ravel())
        lengths, which = pairs.sum(axis=1), words.indices.to_numpy()
        odd, starts, lengths = self.odd[numbers][which], (np.cumsum(lengths) - lengths)[which], lengths[which]
        ids = _gathered(ids, starts, lengths)
        ends = np.cumsum(counts)
        reached = np.concatenate([[0], np.cumsum(lengths)])
        out = []
        for k, (head, last, count) in enumerate(zip(heads, ends, counts)):
            if odd[last - count : last].any():
                out.append(self.whole([texts[k]])[0])
            else:
                out.append(np.concatenate([head, ids[reached[last - count] : reached[last]]]))
        return out


@functools.lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process: a task knows the words of those that ran here before."""
    return WordEncoder(path)


def batches(texts: Sequence[str | None], most: int = 1_000_000) -> list[slice]:
    """Cut a column of texts into runs of about ``most`` characters."""
    cuts, held = [0], 0
    for k, text in enumerate(texts):
        held += len(text or "")
        if held >= most:
            cuts.append(k + 1)
            held = 0
    return [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(texts)]) if b > a]
