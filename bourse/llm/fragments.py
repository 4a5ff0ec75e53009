"""Token ids of short text fragments, each distinct fragment encoded once.

Natural text repeats its words, so a batch is cut into fragments that encode
independently, and only the distinct ones reach the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bourse.llm.common import ranges


def cut_special(cut: np.ndarray, b: np.ndarray, starts: np.ndarray, tokens: Iterable[bytes]) -> None:
    """Cut the texts around every special token in them, and nowhere inside one."""
    flat = b.tobytes()
    for token in tokens:
        at = flat.find(token)
        while at >= 0:
            end = at + len(token)
            if np.searchsorted(starts, at, "right") == np.searchsorted(starts, end - 1, "right"):
                cut[at + 1 : end] = False
                cut[[at, end]] = True
                at = flat.find(token, end)
            else:  # it runs over the end of a text
                at = flat.find(token, at + 1)


class FragmentEncoder:
    """Encodes fragments with a tokenizer of the tokenizers library.

    ``separator`` is a special token of the tokenizer: fragments are joined by it and
    encoded a few at a time, and its id cuts the ids apart again.  A fragment that contains it
    is encoded alone.  Ids of short fragments are remembered, about ``most`` of them.
    """

    #: Fragments that are encoded as one text.
    TOGETHER = 64

    def __init__(self, spec: str, separator: str = "<|endoftext|>", most: int = 300_000, longest: int = 48):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.separator, self.most, self.longest = separator, most, longest
        self.separator_id = self.tokenizer.token_to_id(separator)
        ends = [i for t, i in self.tokenizer.get_vocab().items() if t.endswith("</w>")]
        #: Whether an id ends a word, in a tokenizer that marks the ends of words.
        self.word_end = np.isin(np.arange(self.tokenizer.get_vocab_size()), ends) if ends else None
        self.known = pa.array([], pa.binary())
        self.ids, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _together(self, fragments: pa.Array, by: str, last: str = "") -> tuple[np.ndarray, np.ndarray]:
        """All ids of fragments that are joined a few at a time, and how many each text of them has."""
        edges = np.append(np.arange(0, len(fragments), self.TOGETHER), len(fragments)).astype(np.int32)
        texts = pc.binary_join(pa.ListArray.from_arrays(edges, fragments.cast(pa.string())), by).to_pylist()
        found = [e.ids for e in self.tokenizer.encode_batch_fast([t + last for t in texts], add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum())), counts

    def _fresh(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of distinct fragments in order, and how many each has."""
        text, place = fragments.cast(pa.string()), np.arange(len(fragments))
        alone = pc.match_substring(text, self.separator).to_numpy(zero_copy_only=False)
        parts = []
        for i in np.flatnonzero(alone):
            ids = np.array(self.tokenizer.encode(text[i].as_py(), add_special_tokens=False).ids, np.uint32)
            parts.append((place[i : i + 1], ids, np.array([len(ids)])))
        left = place[~alone]
        if self.word_end is not None and len(left):
            # Where ends of words are marked, fragments of letters alone part by themselves when joined by blanks.
            letters = pc.utf8_is_alpha(pc.utf8_trim_whitespace(text)).to_numpy(zero_copy_only=False)
            plain = left[letters[left]]
            ids, counts = self._together(fragments.take(pa.array(plain)), " ")
            group = np.arange(len(plain)) // self.TOGETHER
            ends = np.flatnonzero(self.word_end[ids]) + 1
            of = np.searchsorted(np.cumsum(counts), ends - 1, "right")
            if np.array_equal(np.bincount(of, minlength=len(counts)), np.bincount(group, minlength=len(counts))):
                parts.append((plain, ids, np.diff(ends, prepend=0)))
                left = left[~letters[left]]
        if len(left):
            ids, _ = self._together(fragments.take(pa.array(left)), self.separator, self.separator)
            mark = ids == self.separator_id
            parts.append((left, ids[~mark], np.diff(np.flatnonzero(mark), prepend=-1) - 1))
        order = np.argsort(np.concatenate([p for p, _, _ in parts])) if parts else place
        flat, counts = (np.concatenate([x, *(p[k] for p in parts)]) for k, x in ((1, self.ids[:0]), (2, self.counts[:0])))
        return flat[ranges((np.cumsum(counts) - counts)[order], counts[order])], counts[order]

    def encode(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each fragment has."""
        coded = fragments.dictionary_encode()
        at = pc.index_in(coded.dictionary, value_set=self.known)
        new = at.is_null().to_numpy(zero_copy_only=False)
        missing = coded.dictionary.filter(pa.array(new))
        place = at.fill_null(0).to_numpy().astype(np.int64)
        place[new] = len(self.known) + np.arange(len(missing))
        fresh, sizes = self._fresh(missing)
        ids, counts = np.concatenate([self.ids, fresh]), np.concatenate([self.counts, sizes])
        which = place[coded.indices.to_numpy(zero_copy_only=False)]
        starts = np.cumsum(counts) - counts
        found = ids[ranges(starts[which], counts[which])], counts[which]
        self._remember(missing, fresh, sizes)
        return found

    def _remember(self, fragments: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        short = pc.less_equal(pc.binary_length(fragments), self.longest).to_numpy(zero_copy_only=False)
        if len(self.known) + short.sum() > self.most:  # start anew from the latest
            self.known, self.ids, self.counts = self.known[:0], self.ids[:0], self.counts[:0]
        self.known = pa.concat_arrays([self.known, fragments.filter(pa.array(short))])
        self.ids = np.concatenate([self.ids, ids[np.repeat(short, counts)]])
        self.counts = np.concatenate([self.counts, counts[short]])
