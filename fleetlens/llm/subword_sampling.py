"""Sampled subword encoding without replacement, and decoding.

A text's segmentations into pieces of a SentencePiece vocabulary are the paths of a lattice. Adding
Gumbel noise to their log-probabilities and taking the k largest samples k distinct segmentations
without replacement. An A-star search finds them without listing all paths: the largest
perturbed value in a region of the lattice has a known distribution, so regions wait in a queue with
their value, the best is opened, the path at its top is emitted, and what remains of the region is
split where it leaves that path.

Pieces never cross the start of a word, so the lattice is a chain of small ones, and each distinct
word of a batch is worked out once. All random numbers are hashes of the row's key, the sample and the
place in the text; the result does not depend on how rows are partitioned.
"""

from __future__ import annotations

import heapq
import math
import os
import sys
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.fingerprints import Sequence, mix
from fleetlens.llm.tables import read_documents

_SEEN_BITS = 20
#: Constants of a linear congruential generator modulo 2**64.
_STEP, _FACTOR = np.uint64(0x9E3779B97F4A7C15), np.uint64(6364136223846793005)


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Vocabulary:
    """The pieces of a SentencePiece model with weights for sampling.

    The scores of a BPE model are merge ranks, not log-probabilities. Pieces are weighted by Zipf's
    law over these ranks; a unigram model's scores are used as they are.
    """

    def __init__(self, model: bytes):
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(reader.get_piece_size())
        normal = [i for i in ids if not (reader.is_control(i) or reader.is_unknown(i) or reader.is_byte(i) or reader.is_unused(i))]
        pieces = {i: reader.id_to_piece(i).replace("▁", " ") for i in normal}
        score = np.array([reader.get_score(i) for i in ids])
        ranks = bool((score[normal] == np.round(score[normal])).all())
        self.weight = np.log(1 / (2.0 - score)) if ranks else score
        self.bytes_from = reader.piece_to_id("<0x00>")
        self.byte_weight = float(self.weight[normal].min()) - 1
        self.weight[self.bytes_from : self.bytes_from + 256] = self.byte_weight
        spelled = [pieces[i].encode() if i in pieces else b"" for i in ids]
        spelled[self.bytes_from : self.bytes_from + 256] = [bytes([value]) for value in range(256)]
        self.spelled = pa.array(spelled, pa.large_binary())
        points = _points("".join(pieces.values()))
        ends = np.cumsum([len(x) for x in pieces.values()])
        starts = np.concatenate([[0], ends[:-1]])
        self.longest = int((ends - starts).max())
        sequence = Sequence(mix(points))
        keys = sequence.stretch(starts, ends)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(normal, np.int32)[order]
        #: Place of the first key with given leading bits, and how many share their bits at most.
        leading = self.keys >> np.uint64(64 - _SEEN_BITS)
        self.first = np.full(1 << _SEEN_BITS, -1, np.int32)
        self.first[leading[::-1]] = np.arange(len(keys), dtype=np.int32)[::-1]
        self.shared = int(np.bincount(leading.astype(np.int64)).max())
        #: What a stretch whose key has given leading bits may be: a piece (1), the beginning of a longer one (2).
        self.may_be = (self.first >= 0).astype(np.uint8)
        for n in range(1, self.longest):
            start = starts[ends - starts > n]
            self.may_be[sequence.stretch(start, start + n) >> np.uint64(64 - _SEEN_BITS)] |= 2
        #: Characters that only occur as pieces of their own, next to which a word can be cut.
        self.single = np.ones(0x110000, bool)
        self.single[_points("".join(x for x in pieces.values() if len(x) > 1)).astype(np.int64)] = False

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the keys belong to pieces, the ids of these, and which keys may begin a longer piece."""
        leading = (keys >> np.uint64(64 - _SEEN_BITS)).view(np.int64)
        may_be = self.may_be[leading]
        some = np.flatnonzero(may_be & 1)
        place, wanted = self.first[leading[some]], keys[some]
        for _ in range(self.shared - 1):
            place = np.where((self.keys[place] != wanted) & (place + 1 < len(self.keys)), place + 1, place)
        known = self.keys[place] == wanted
        return some[known], self.ids[place[known]], np.flatnonzero(may_be & 2)

    def spell(self, pieces: pa.ListArray) -> list[str]:
        """The texts that lists of pieces spell; the blank put before each text is left out."""
        joined = self.spelled.take(pieces.flatten())
        ends = np.frombuffer(joined.buffers()[1], np.int64)[np.concatenate([[0], np.cumsum(pieces.value_lengths().to_numpy())])]
        data = memoryview(joined.buffers()[2] or b"")
        return [str(data[a + 1 : b], "utf-8") for a, b in zip(ends[:-1], ends[1:], strict=True)]


@cache
def load_vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary, built once in each process."""
    return Vocabulary(model)


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


def _state(*parts: np.ndarray | int) -> np.ndarray:
    """Hashes of the given whole numbers."""
    state = np.zeros(1, np.uint64)
    for part in parts:
        state = mix(state + np.atleast_1d(part).astype(np.uint64) * _STEP + _STEP)
    return state


def _uniform(state: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1 from hashes."""
    return ((state >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)


class Lattice:
    """The lattices of all distinct words of a batch, end to end.

    Nodes are the places between characters; each word has one more than characters.
    """

    def __init__(self, vocabulary: Vocabulary, points: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        size = ends - starts
        self.first = np.cumsum(size + 1) - size - 1
        nodes = int((size + 1).sum())
        offset = np.arange(nodes) - np.repeat(self.first, size + 1)
        self.left = np.repeat(size, size + 1) - offset
        inside = np.flatnonzero(self.left)
        chars = np.zeros(nodes, np.uint64)
        chars[inside] = points[(np.repeat(starts, size + 1) + offset)[inside]]
        sequence = Sequence(mix(chars))
        begin, length, piece, rank = [], [], [], []
        steps = np.zeros(nodes, np.int32)

        def add(at: np.ndarray, n: int, ids: np.ndarray) -> None:
            begin.append(at)
            length.append(np.full(len(at), n, np.int32))
            piece.append(ids)
            rank.append(steps[at])
            steps[at] += 1

        active = inside
        for n in range(1, vocabulary.longest + 1):
            active = active[self.left[active] >= n]
            if not len(active):
                break
            known, ids, longer = vocabulary.find(sequence.stretch(active, active + n))
            add(active[known], n, ids)
            active = active[longer]
            if n == 1:
                # Characters without a piece are spelled in bytes. One byte is a piece of its own; for
                # several, the step holds the code point instead, as a negative number.
                spelled = inside[steps[inside] == 0]
                code = chars[spelled].astype(np.int64)
                add(spelled, 1, np.where(code < 0x80, vocabulary.bytes_from + code, -1 - code))
        self.edges = np.concatenate([[0], np.cumsum(steps)])
        begin = np.concatenate(begin)
        # Steps in order of their node: each knows how many shorter ones leave it.
        order = np.empty(len(begin), np.int64)
        order[self.edges[begin] + np.concatenate(rank)] = np.arange(len(begin))
        begin, self.length, self.piece = begin[order], np.concatenate(length)[order], np.concatenate(piece)[order]
        self.end = begin + self.length
        weight = vocabulary.weight.take(self.piece, mode="clip")
        spelled = np.flatnonzero(self.piece < 0)
        code = -1 - self.piece[spelled]
        weight[spelled] = vocabulary.byte_weight * (1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))
        # Nodes in order of the distance to their word's end, and their steps in the same order. Short
        # integers are sorted by counting.
        longest = int(self.left.max(initial=0))
        by_left = np.argsort(self.left.astype(np.uint16 if longest < 1 << 16 else np.int64), kind="stable")
        by_left = by_left[len(self.left) - len(inside) :]
        count = steps[by_left]
        cut = np.concatenate([[0], np.cumsum(count)])
        edge = np.repeat(self.edges[by_left] - cut[:-1], count) + np.arange(len(begin))
        value, end, total = weight[edge], self.end[edge], np.zeros(nodes)
        levels = np.concatenate([[0], np.cumsum(np.bincount(self.left, minlength=longest + 1)[1:])])
        for low, high in zip(levels[:-1], levels[1:], strict=True):
            if low < high:
                part = slice(cut[low], cut[high])
                value[part] += total[end[part]]
                first = cut[low:high] - cut[low]
                most = np.maximum.reduceat(value[part], first)
                sums = most + np.log(np.add.reduceat(np.exp(value[part] - np.repeat(most, count[low:high])), first))
                total[by_left[low:high]] = sums
                value[part] -= np.repeat(sums, count[low:high])
        self.log_chance = np.empty(len(begin))
        self.log_chance[edge] = value
        self.sums = np.concatenate([[0.0], np.cumsum(np.exp(self.log_chance))])

    def step(self, node: np.ndarray, u: np.ndarray) -> np.ndarray:
        """A random edge out of each node."""
        low, high = self.edges[node], self.edges[node + 1]
        target = self.sums[low] + u * (self.sums[high] - self.sums[low])
        # Most nodes have few edges, so going through them takes less than a search in all sums.
        edge, last = low, high - 1
        behind = np.flatnonzero((self.sums[low + 1] <= target) & (low < last))
        while len(behind):
            edge[behind] += 1
            now = edge[behind]
            behind = behind[(self.sums[now + 1] <= target[behind]) & (now < last[behind])]
        return edge

    def others(self, node: int, taken: list[tuple[int, ...]], depth: int = 0, memo: dict | None = None) -> tuple[float, list]:
        """Probability of all paths from a node but those taken, in total and by first edge.

        The taken paths lead to the node with their first ``depth`` edges. Only sums of positive terms are
        taken, so that tiny rests are exact and an empty one is 0. ``memo`` keeps the results of nodes
        further on.
        """
        memo = {} if memo is None else memo
        key = depth, tuple(map(id, taken))
        if key not in memo:
            edges = []
            if all(len(x) > depth for x in taken):
                low, high = self.edges[node : node + 2].tolist()
                next_edges = {x[depth] - 1 for x in taken}
                for edge, chance in enumerate(map(math.exp, self.log_chance[low:high].tolist()), low):
                    through = [x for x in taken if x[depth] == edge + 1] if edge in next_edges else []
                    edges.append((edge, chance * self.others(int(self.end[edge]), through, depth + 1, memo)[0] if through else chance, through))
            memo[key] = sum(x[1] for x in edges), edges
        return memo[key]

    def leave(self, path: np.ndarray, at: int, node: int, taken: list[tuple[int, ...]], u: float) -> tuple[int, int]:
        """Sample the start of another path than those taken; returns where it has left them all."""
        memo: dict = {}
        depth = 0
        while taken:
            total, edges = self.others(node, taken, depth, memo)
            u *= total
            for edge, chance, through in edges:
                if chance > 0:
                    chosen = edge, chance, through
                    if u < chance:
                        break
                    u -= chance
            edge, chance, taken = chosen
            u = min(max(u / chance, 0.0), 1 - 1e-12)
            path[at] = edge + 1
            at, node, depth = at + int(self.length[edge]), int(self.end[edge]), depth + 1
        return at, node


class Batch:
    """Some texts, cut into words, with the lattice of their distinct words."""

    def __init__(self, vocabulary: Vocabulary, keys: np.ndarray, texts: list[str]):
        self.vocabulary, self.keys = vocabulary, keys
        self.points = _points("".join(" " + x for x in texts))
        sizes = np.array([len(x) + 1 for x in texts])
        self.begin = np.concatenate([[0], np.cumsum(sizes)])
        code = self.points.astype(np.int64)
        space, single = code == 32, vocabulary.single[code]
        cut = single.copy()
        cut[1:] |= single[:-1] | (space[1:] & ~space[:-1])
        cut[self.begin[:-1]] = True
        starts = np.flatnonzero(cut)
        self.words, self.word_ends = starts, np.append(starts[1:], len(code))
        ends = self.word_ends
        # A search along a path goes as deep as the path is long.
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 1000 + 2 * int((ends - starts).max(initial=0))))
        prints = mix(Sequence(mix(self.points)).stretch(self.words, ends) + (ends - self.words).astype(np.uint64))
        self.by_kind = np.argsort(prints)
        first = np.ones(len(prints), bool)
        first[1:] = prints[self.by_kind][1:] != prints[self.by_kind][:-1]
        one, self.kind = self.by_kind[first], np.empty(len(prints), np.int64)
        self.kind[self.by_kind] = np.cumsum(first) - 1
        self.lattice = Lattice(vocabulary, self.points, self.words[one], ends[one])
        self.first_word = np.searchsorted(self.words, self.begin)
        self.text_of_word = np.repeat(np.arange(len(texts)), np.diff(self.first_word))

    def draw(self, path: np.ndarray, words: np.ndarray, sample: int) -> None:
        """Sample the segmentation of the given words into ``path``: at each piece's start, its edge + 1."""
        at, node = self.words[words], self.lattice.first[self.kind[words]]
        text = self.text_of_word[words]
        self._walk(path, at, node, _state(self.keys[text], at - self.begin[text], sample))

    def _walk(self, path: np.ndarray, at: np.ndarray, node: np.ndarray, state: np.ndarray) -> None:
        """Go on from the given places and nodes to the ends of their words."""
        while len(at):
            edge = self.lattice.step(node, _uniform(state))
            path[at] = edge + 1
            node, at = self.lattice.end[edge], at + self.lattice.length[edge]
            more = np.flatnonzero(self.lattice.left[node])
            at, node, state = at[more], node[more], state[more] * _FACTOR + _STEP

    def word_path(self, path: np.ndarray, word: int) -> tuple[int, ...]:
        part = path[self.words[word] : self.word_ends[word]]
        return tuple(part[part > 0].tolist())

    def others_than(self, path: np.ndarray, word: int) -> float:
        """Probability of all segmentations of a word but the given one."""
        return self.lattice.others(int(self.lattice.first[self.kind[word]]), [self.word_path(path, word)])[0]

    def draw_others(self, path: np.ndarray, taken: dict[int, list[tuple[int, ...]]], sample: int) -> None:
        """Sample for each given word a segmentation other than those taken, and note it there."""
        words = np.array(list(taken), int)
        text = self.text_of_word[words]
        state = _state(self.keys[text], self.words[words] - self.begin[text], sample, 1 << 43)
        at, node = self.words[words], self.lattice.first[self.kind[words]]
        for i, (word, u) in enumerate(zip(words.tolist(), _uniform(state).tolist(), strict=True)):
            at[i], node[i] = self.lattice.leave(path, int(at[i]), int(node[i]), taken[word], u)
        more = np.flatnonzero(self.lattice.left[node])
        self._walk(path, at[more], node[more], mix(state[more]))
        for word in words.tolist():
            taken[word].append(self.word_path(path, word))


def _shifted(limit: float | np.ndarray, log_mass: np.ndarray, u: np.ndarray) -> np.ndarray:
    """The largest perturbed value in regions of the given mass, known to be below ``limit``."""
    with np.errstate(over="ignore"):
        return -np.logaddexp(-limit, np.log(-np.log(u)) - log_mass)


def sample_paths(batch: Batch, k: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to k distinct segmentations: its edges, log-probability and perturbed value.

    The value after the last, with which inclusion scores are worked out, ends each list (no path).
    """
    texts = len(batch.begin) - 1
    found: list[list] = [[] for _ in range(texts)]
    queues: list[list] = [[] for _ in range(texts)]
    first = -np.log(-np.log(_uniform(_state(batch.keys, 1 << 40))))
    paths: list[np.ndarray] = []
    # A region: perturbed value, the path it leaves, the word where, and that word's segmentations taken.
    opened = {t: (first[t], None, int(batch.first_word[t]), []) for t in range(texts)}
    chances = np.concatenate([[0.0], batch.lattice.log_chance])
    for sample in range(k):
        path = np.zeros(len(batch.points), np.int32)
        fresh, others = np.zeros(len(batch.words), bool), {}
        for t, (_, base, word, taken) in opened.items():
            if base is None:
                fresh[batch.first_word[t] : batch.first_word[t + 1]] = True
            else:
                path[batch.begin[t] : batch.words[word]] = paths[base][batch.begin[t] : batch.words[word]]
                others[word] = taken
                fresh[word + 1 : batch.first_word[t + 1]] = True
        batch.draw_others(path, others, sample)
        # Equal words one after the other, so that their lattice stays in cache.
        batch.draw(path, batch.by_kind[fresh[batch.by_kind]], sample)
        paths.append(path)
        each = chances[path]
        by_word = np.minimum(np.add.reduceat(each, batch.words), 0.0) if len(batch.words) else each
        with np.errstate(divide="ignore"):
            other = np.log(-np.expm1(by_word))
        # Rounding hides alternatives this rare, so their probability is summed up anew. Only one path of a
        # word can leave so little to the others.
        limit, searched = np.zeros(texts), np.zeros(texts, bool)
        limit[list(opened)], searched[list(opened)] = [x[0] for x in opened.values()], True
        rare = np.flatnonzero((other < -25) & searched[batch.text_of_word])
        _, example, same = np.unique(batch.kind[rare], return_index=True, return_inverse=True)
        rest = [batch.others_than(path, word) for word in rare[example].tolist()]
        other[rare] = np.array([math.log(x) if x > 0 else -np.inf for x in rest])[same]
        # Log-probability of each text's path up to each word.
        until, before = np.zeros(len(by_word)), np.zeros(len(by_word))
        for t in opened:
            np.cumsum(by_word[batch.first_word[t] : batch.first_word[t + 1]], out=until[batch.first_word[t] : batch.first_word[t + 1]])
        before[1:] = until[:-1]
        before[batch.first_word[:-1]] = 0
        noise = _state(batch.keys[batch.text_of_word], batch.words - batch.begin[batch.text_of_word], sample, 1 << 42)
        values = _shifted(limit[batch.text_of_word], before + other, _uniform(noise))
        # What is left of the regions opened, at the word where they leave their path.
        left = [(t, word, taken) for t, (_, base, word, taken) in opened.items() if base is not None]
        rest = np.array([batch.lattice.others(int(batch.lattice.first[batch.kind[word]]), taken)[0] for _, word, taken in left])
        left, rest = [x for x, more in zip(left, rest > 0, strict=True) if more], rest[rest > 0]
        if left:
            at, words = np.array([x[0] for x in left]), np.array([x[1] for x in left])
            noise = _state(batch.keys[at], words - batch.first_word[at], sample, 1 << 41)
            mine = _shifted(limit[at], before[words] + np.log(rest), _uniform(noise))
            for value, (t, word, taken) in zip(mine.tolist(), left, strict=True):
                heapq.heappush(queues[t], (-value, sample, word, taken))
        wanted = k - sample
        for t, (value, base, word, _) in opened.items():
            high = int(batch.first_word[t + 1])
            found[t].append((sample, until[high - 1], value))
            low = int(batch.first_word[t]) if base is None else word + 1
            # Masses fall off fast; only the best of the new regions can ever be opened.
            mine = values[low:high]
            if wanted == 1:
                best = [int(mine.argmax())] if low < high else []
            else:
                best = np.argpartition(-mine, wanted)[:wanted].tolist() if len(mine) > wanted else range(len(mine))
            for i in best:
                # A word without another segmentation has no finite value.
                if math.isfinite(mine[i]):
                    heapq.heappush(queues[t], (-float(mine[i]), sample, low + i, [batch.word_path(path, low + i)]))
        opened = {}
        for t in range(texts):
            if queues[t] and len(found[t]) == sample + 1:
                value, base, word, taken = heapq.heappop(queues[t])
                opened[t] = (-value, base, word, list(taken))
    ends = [opened[t][0] if t in opened else -np.inf for t in range(texts)]
    return [[(paths[s][batch.begin[t] : batch.begin[t + 1]], p, v) for s, p, v in found[t]] + [(None, 0.0, ends[t])] for t in range(texts)]


def piece_ids(batch: Batch, path: np.ndarray) -> np.ndarray:
    """The ids along a path; characters without a piece become the ids of their bytes."""
    pieces = batch.lattice.piece[path[path > 0] - 1]
    if (pieces >= 0).all():
        return pieces.astype(np.int32)
    ids: list[int] = []
    for piece in pieces.tolist():
        ids += [piece] if piece >= 0 else [batch.vocabulary.bytes_from + x for x in chr(-1 - piece).encode()]
    return np.array(ids, np.int32)


def _parts(batches: Iterator[pa.RecordBatch], sizes: Callable[[pa.RecordBatch], pa.Array], most: int) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows whose ``sizes`` add up to ``most`` or less, or single larger rows.

    They are copies, because any part of a batch keeps all of its memory.
    """
    for rows in batches:
        size = np.cumsum(pc.fill_null(sizes(rows), 0).to_numpy())
        start = 0
        while start < len(size):
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + most, "right")))
            yield rows.take(pa.array(np.arange(start, end)))
            start = end
        del rows


SAMPLES = "doc_id long, sample int, pieces array<int>, log_probability double, log_inclusion double"


def sample_encodings(docs: DataFrame, model: bytes, k: int = 2, most: int = 1 << 19) -> DataFrame:
    """k distinct segmentations of every whole text, sampled without replacement.

    ``model`` is the content of a SentencePiece model file. Returns a row per sample: doc_id, sample
    (from 1), pieces (ids), log_probability of the segmentation, and log_inclusion, the logarithm of its
    chance to be among the k given the value at which the search stopped.

    Null and empty texts have one sample without pieces. A text with fewer than k segmentations has
    as many samples as those. Equal rows have equal samples; a null doc_id counts as key 0. Other
    columns are ignored. ``most`` is the number of characters worked on at once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches):
        vocabulary = load_vocabulary(shared.value)
        for part in _parts(batches, lambda rows: pc.utf8_length(rows["text"]), most):
            yield _encode(vocabulary, part["doc_id"].to_pylist(), [x or "" for x in part["text"].to_pylist()], k)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, SAMPLES)


def _encode(vocabulary: Vocabulary, ids: list, texts: list[str], k: int) -> pa.RecordBatch:
    full = [i for i, x in enumerate(texts) if x]
    empty = [(ids[i], 1, np.zeros(0, np.int32), 0.0, 0.0) for i, x in enumerate(texts) if not x]
    rows = list(empty)
    if full:
        keys = np.array([ids[i] or 0 for i in full], np.int64).view(np.uint64)
        batch = Batch(vocabulary, keys, [texts[i] for i in full])
        for i, (*samples, (_, _, stop)) in zip(full, sample_paths(batch, k), strict=True):
            for number, (path, chance, _) in enumerate(samples, 1):
                rate = chance - stop
                included = rate if rate < -30 else float(np.log(-np.expm1(-np.exp(min(rate, 700.0)))))
                rows.append((ids[i], number, piece_ids(batch, path), chance, included))
    lengths = np.cumsum([0, *(len(x[2]) for x in rows)]).astype(np.int32)
    pieces = pa.ListArray.from_arrays(lengths, pa.array(np.concatenate([x[2] for x in rows]), pa.int32()))
    column = lambda n, kind: pa.array([x[n] for x in rows], kind)
    return pa.RecordBatch.from_arrays(
        [column(0, pa.int64()), column(1, pa.int32()), pieces, column(3, pa.float64()), column(4, pa.float64())],
        ["doc_id", "sample", "pieces", "log_probability", "log_inclusion"],
    )


def decode_pieces(encoded: DataFrame, model: bytes, keep: bool = False, most: int = 1 << 17) -> DataFrame:
    """Replace the column ``pieces`` by ``text``, the text that the pieces spell; ``keep`` leaves the pieces beside it.

    ``most`` is the number of pieces worked on at once; spelling takes many times the memory of their ids.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    others = [x for x in encoded.columns if keep or x != "pieces"]

    def decode(batches):
        vocabulary = load_vocabulary(shared.value)
        for part in _parts(batches, lambda rows: pc.list_value_length(rows["pieces"]), most):
            texts = vocabulary.spell(part["pieces"])
            yield pa.RecordBatch.from_arrays([*(part[x] for x in others), pa.array(texts, pa.string())], [*others, "text"])

    return encoded.select(*others, *([] if keep else ["pieces"])).mapInArrow(
        decode, ", ".join([*(f"`{x}` {kind}" for x, kind in encoded.select(*others).dtypes), "text string"])
    )


def read_vocabulary(path: str | None = None) -> bytes:
    with open(path or vocabulary_path(), "rb") as file:
        return file.read()


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled encodings of every document: their pieces, and a digest of the text they decode to."""
    model = read_vocabulary()
    encoded = sample_encodings(read_documents(spark, data_dir), model, k=2)
    digested = encoded.withColumns({"n_pieces": F.size("pieces"), "pieces_hash": F.xxhash64("pieces")})
    return decode_pieces(digested, model, keep=True).withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")
