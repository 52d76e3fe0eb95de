"""Subword encoding with sampled segmentations, and decoding.

A SentencePiece vocabulary gives each text a lattice: every way to cut it into pieces,
with a probability.  For training with subword regularisation, k different segmentations
of each text are drawn without replacement by the Gumbel top-k method: each segmentation
has a random score, its log-probability plus Gumbel noise, and the k with the largest
scores are taken.

The search never lists the segmentations.  A sample is drawn by walking the lattice
backwards; at each step the ways not taken form a part of the space whose largest score
has a known distribution below the sample's own.  The part with the largest score is
searched next, with its first step restricted, which splits it into parts again.  The
best score left after k samples gives each sample's probability of being included.

Noise comes from a hash of the row key, so a row gives the same samples on any cluster.
Characters outside the vocabulary become byte pieces and every sample decodes to exactly
its text.  A null text counts as empty, which has one segmentation, without pieces.  A
text with fewer than k segmentations gets them all.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from citypulse.llm.shipping import send_package
from citypulse.llm.storage import table
from citypulse.llm.words import mixed

SAMPLES = 2
GROUP_CHARS = 500_000
SPACE = "▁"  # stands for a space in the vocabulary
LITERAL_SPACE = "\ud800"  # stands here for U+2581 in a text; no UTF-8 text holds it
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
ONES = np.uint64(0x0101010101010101)
ROWS = 1 << 14  # nodes looked at together, so that copies of their edges stay small
UNKNOWN_PROB = 1e-10
LONG_WORD = 64  # characters from which it pays to look for places to cut a word
NEGLIGIBLE = 40.0  # nats below the likeliest part at which a part is left out; less than double precision shows

SAMPLED = "sample int, ids array<int>, log_prob double, log_inclusion double"


class Vocabulary:
    """Pieces with log-probabilities, in tables for looking up many substrings at once.

    A unigram model has log-probabilities.  A byte-pair model only ranks its pieces; then
    the piece of rank r has a probability in proportion to 1 / (r + 2), as word
    frequencies fall about so.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        size = model.vocab_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        scores = np.array([model.get_score(i) for i in range(size)])
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if len(set(self.byte_ids.tolist())) < 256:
            raise ValueError("the vocabulary needs byte pieces, or some texts couldn't be encoded")
        normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        if not (scores % 1).any():
            scores = -np.log(2 - scores)
            scores -= np.log(np.exp(scores[normal]).sum())
        self.size, self.probs = size, np.exp(scores)
        self.bytes = [p.replace(SPACE, " ").encode() for p in pieces]
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])
        whole = any(re.search(f"[^{SPACE}]{SPACE}", pieces[i]) for i in normal)
        self.words = re.compile("(?s).+" if whole else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.by_length = {}
        for n in sorted({len(pieces[i]) for i in normal}):
            ids = np.array([i for i in normal if len(pieces[i]) == n])
            codes = np.array([[ord(c) for c in pieces[i]] for i in ids], np.uint64)
            keys = np.zeros(len(ids), np.uint64)
            for column in codes.T:
                keys = (keys + column) * HASH_STEP
            order = np.argsort(keys)
            seen = np.zeros(1 << 16, bool)
            seen[keys >> np.uint64(48)] = True
            self.by_length[n] = keys[order], ids[order], seen

    def split(self, text: str | None) -> list[str]:
        """Words, each with the spaces before it; long ones in parts.  No piece reaches across."""
        if not text:
            return []
        words = self.words.findall(SPACE + text.replace(SPACE, LITERAL_SPACE).replace(" ", SPACE))
        if max(map(len, words)) <= LONG_WORD:
            return words
        return [part for word in words for part in (self.cut(word) if len(word) > LONG_WORD else [word])]

    def cut(self, word: str) -> list[str]:
        """The word, cut wherever none of the pieces found in it reaches across."""
        codes = code_points(word)
        change = np.zeros(len(word) + 1, np.int64)  # in the number of pieces that reach across
        for n, starts, _ in self.find(codes, np.arange(len(word), 0, -1)):
            change[starts + 1] += 1
            change[starts + n] -= 1
        cuts = [*np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist(), len(word)]
        return [word[a:b] for a, b in pairwise(cuts)]

    def find(self, codes: np.ndarray, left: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, where pieces of that length start, and their ids.

        left is the number of characters from each place to the end of its word.
        """
        places, keys = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        for n in range(1, max(self.by_length) + 1):
            within = left[places] >= n
            places = places[within]
            keys = (keys[within] + codes[places + n - 1]) * HASH_STEP
            if n not in self.by_length:
                continue
            hashes, ids, seen = self.by_length[n]
            maybe = np.flatnonzero(seen[keys >> np.uint64(48)])
            near = np.minimum(np.searchsorted(hashes, keys[maybe]), len(hashes) - 1)
            real = hashes[near] == keys[maybe]
            yield n, places[maybe[real]], ids[near[real]]

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """The text that each list of ids stands for; null for null."""
        pieces = pa.array(self.bytes, pa.large_binary()).take(encoded.flatten())
        ends = np.cumsum([0, *pc.list_value_length(encoded).fill_null(0).to_pylist()])
        borders = np.frombuffer(pieces.buffers()[1], np.int64, len(pieces) + 1, pieces.offset * 8)[ends]
        some = np.diff(borders) > 0
        letters = np.delete(np.frombuffer(pieces.buffers()[2] or b"", np.uint8, borders[-1]), borders[:-1][some])  # without the space in front
        borders = borders - np.cumsum([0, *some])
        texts = pa.Array.from_buffers(pa.large_binary(), len(encoded), [None, pa.py_buffer(borders), pa.py_buffer(letters)])
        return pc.if_else(encoded.is_valid(), texts.cast(pa.string()), None)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


class Lattice:
    """The lattices of many words.

    A node is a word's character; its edges are the pieces that end there, one place for
    each length.  Words are in order of falling length and nodes in order of their depth
    in the word, so the nodes of one depth lie together.  piece is an edge's piece, or the
    vocabulary's size for a character that needs several byte pieces.  given is an edge's probability
    given that its node is passed; an edge's number is its node's times width, plus its
    length less one.
    """

    def __init__(self, words: list[str], vocabulary: Vocabulary):
        codes = code_points("".join(words))
        size = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-size, kind="stable")
        longest = int(size.max(initial=0))
        self.count = np.searchsorted(-size[order], -np.arange(1, longest + 1), "right")  # words by depth
        self.offset = np.concatenate([[0], np.cumsum(self.count)]).astype(np.int64)
        self.width = width = -(-max(vocabulary.by_length) // 8) * 8  # whole groups of eight, for choose
        self.given = np.zeros((len(codes), width), np.float32)
        self.piece = np.zeros((len(codes), width), np.min_scalar_type(vocabulary.size))
        self.depth = np.repeat(np.arange(longest), self.count)
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(len(words))
        place = np.arange(len(codes)) - np.repeat(np.cumsum(size) - size, size)
        node = self.offset[place] + np.repeat(rank, size)
        for n, starts, ids in vocabulary.find(codes, np.repeat(size, size) - place):
            ends = node[starts + n - 1]
            self.given[ends, n - 1] = vocabulary.probs[ids]
            self.piece[ends, n - 1] = ids
        self.letter = np.empty(len(codes), np.int32)
        self.letter[node] = codes
        other = np.flatnonzero(self.given[:, 0] == 0)
        points = self.letter[other]
        self.given[other, 0] = UNKNOWN_PROB
        self.piece[other, 0] = np.where(points < 128, vocabulary.byte_ids[np.minimum(points, 127)], vocabulary.size)
        self.letter[self.letter == ord(LITERAL_SPACE)] = ord(SPACE)
        # Probabilities of reaching the last nodes, the nearest first, up to a factor for each word.
        reach = np.ones((len(words), 1))
        for n, low, high in zip(self.count, self.offset[:-1], self.offset[1:], strict=True):
            reach = reach[:n, :width]
            given = self.given[low:high, :reach.shape[1]]
            given *= reach
            total = given.sum(axis=1, keepdims=True)
            given /= total
            reach = np.concatenate([np.ones((n, 1)), reach / total], axis=1)
        self.sums = np.cumsum(self.given, axis=1)
        self.end = np.empty(len(words), np.int64)
        self.end[order] = self.offset[size[order] - 1] + np.arange(len(words))

    def choose(self, nodes: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """For each node an edge that ends there, by probability."""
        chances, places = chances.astype(np.float32)[:, None], np.zeros(len(nodes), np.int64)
        for low in range(0, len(nodes), ROWS):
            below = (self.sums[nodes[low:low + ROWS]] <= chances[low:low + ROWS]).view(np.uint64)
            for eight in below.T:  # the product's top byte is the sum of eight bytes
                places[low:low + ROWS] += (eight * ONES >> np.uint64(56)).astype(np.int64)
        lost = np.flatnonzero(places == self.width)  # the sum of all fell short by rounding
        places[lost] = self.given[nodes[lost]].argmax(axis=1)
        return nodes * self.width + places

    def start(self, edges: np.ndarray) -> np.ndarray:
        """The node where each edge starts, or -1 for the beginning of its word."""
        nodes, length = edges // self.width, edges % self.width + 1
        depth = self.depth[nodes]
        return np.where(depth >= length, nodes - self.offset[depth] + self.offset[depth - length], -1)

    def log_given(self, edges: np.ndarray) -> np.ndarray:
        return np.log(self.given.ravel()[edges].astype(np.float64))

    def log_others(self, edges: np.ndarray) -> np.ndarray:
        """Log-probability of any other edge at the same node."""
        others = 1 - self.given.ravel()[edges].astype(np.float64)
        every = np.flatnonzero(others < 0.01)
        for low in range(0, len(every), ROWS):
            small = every[low:low + ROWS]
            rows = self.given[edges[small] // self.width].astype(np.float64)
            rows[np.arange(len(small)), edges[small] % self.width] = 0
            others[small] = rows.sum(axis=1)
        with np.errstate(divide="ignore"):
            return np.log(others)


def uniform(seeds: np.ndarray, *numbers: np.ndarray | int) -> np.ndarray:
    """Numbers between 0 and 1, exclusive, from a hash of the arguments."""
    for x, step in zip(numbers, (0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3), strict=False):
        seeds = seeds + np.asarray(x).astype(np.uint64) * np.uint64(step)
    return ((mixed(seeds) >> np.uint64(12)).astype(np.float64) + 0.5) / 2**52


def gumbel_below(location: np.ndarray, bound: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Gumbel variables at the locations, given that they are below the bound."""
    return -np.logaddexp(np.log(-np.log(chance)) - location, -bound)


class Search:
    """Samples of a group of texts; a text's steps go word by word, each from its end."""

    def __init__(self, texts: list[str | None], seeds: np.ndarray, vocabulary: Vocabulary):
        number = defaultdict(count().__next__)
        split = [np.array([number[word] for word in vocabulary.split(x)], np.int64) for x in texts]
        self.first_word = np.cumsum([0, *map(len, split)])
        kinds = np.concatenate([np.zeros(0, np.int64), *split])
        self.lattice = Lattice(list(number), vocabulary)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first_word))
        self.end = self.lattice.end[kinds]
        self.seeds = seeds

    def walk(self, words: np.ndarray, nodes: np.ndarray, sample: int) -> tuple[np.ndarray, np.ndarray]:
        """Free steps from the nodes to the words' beginnings: words and edges, in order."""
        done_words, done_edges = [], []
        step = 0
        seeds = self.seeds[self.text[words]] + mixed((words - self.first_word[self.text[words]]).astype(np.uint64))
        while True:
            going = nodes >= 0
            words, nodes, seeds = words[going], nodes[going], seeds[going]
            if not len(words):
                break
            edges = self.lattice.choose(nodes, uniform(seeds, sample, step))
            done_words.append(words)
            done_edges.append(edges)
            nodes = self.lattice.start(edges)
            step += 1
        if not step:
            return words, words
        words, edges = np.concatenate(done_words), np.concatenate(done_edges)
        order = np.argsort(words, kind="stable")
        return words[order], edges[order]

    def parts(self, texts: np.ndarray, edges: np.ndarray, bound: np.ndarray, sample: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each step, the largest score among the segmentations that first differ there,
        and the log-probability of the steps before it; for each text, that of all steps."""
        given = self.lattice.log_given(edges)
        before = np.cumsum(given) - given
        first = np.flatnonzero(np.diff(texts, prepend=-1))
        size = np.diff(first, append=len(texts))
        before -= np.repeat(before[first], size)
        location = np.full(len(texts), -np.inf)
        near = before > -NEGLIGIBLE  # a part is at most as likely as the steps before it
        location[near] = before[near] + self.lattice.log_others(edges[near])
        most = np.repeat(np.maximum.reduceat(location, first), size) if len(texts) else location
        more = ~near & (before > most - NEGLIGIBLE)
        location[more] = before[more] + self.lattice.log_others(edges[more])
        most = np.repeat(np.maximum.reduceat(location, first), size) if len(texts) else location
        at = np.flatnonzero((location > most - NEGLIGIBLE) & (location > -np.inf))
        place = at - np.repeat(first, size)[at]
        out = np.full(len(texts), -np.inf)
        out[at] = gumbel_below(location[at], bound[texts[at]], uniform(self.seeds[texts[at]], sample, place, 1))
        return out, before, np.bincount(texts, given, len(self.seeds))

    def run(self, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each sample: its number, the texts that have it, their edges one after another
        and how many each has, log-probabilities, inclusion."""
        words, edges = self.walk(np.arange(len(self.end)), self.end, 0)
        texts = self.text[words]
        scores = -np.log(-np.log(uniform(self.seeds, 0, 2)))
        cuts = np.searchsorted(texts, np.arange(len(self.seeds) + 1))
        left, _, whole = self.parts(texts, edges, scores, 0)
        drawn = [[(words[a:b], edges[a:b], left[a:b], {}, x)]
                 for a, b, x in zip(cuts[:-1].tolist(), cuts[1:].tolist(), whole.tolist(), strict=True)]
        for sample in range(1, k):
            self.next_sample(drawn, sample)
        bests = np.array([max((s[2].max(initial=-np.inf) for s in samples), default=-np.inf) for samples in drawn])
        for sample in range(k):
            having = np.array([i for i, samples in enumerate(drawn) if len(samples) > sample], np.int64)
            none = np.zeros(0, np.int64)
            words = np.concatenate([none, *(drawn[i][sample][0] for i in having)])
            edges = self.forward(words, np.concatenate([none, *(drawn[i][sample][1] for i in having)]))
            sizes = np.array([len(drawn[i][sample][0]) for i in having], np.int64)
            log_probs = np.array([drawn[i][sample][4] for i in having], np.float64)
            with np.errstate(over="ignore", divide="ignore"):
                ratio = log_probs - bests[having]
                included = np.where(ratio < -30, ratio, np.log(-np.expm1(-np.exp(ratio))))
            yield sample, having, edges, sizes, log_probs, included

    def next_sample(self, drawn: list, sample: int) -> None:
        """Add to each text the best segmentation that it doesn't have yet, if there is one."""
        having, sources, steps, taken, bounds = [], [], [], [], np.zeros(len(drawn))
        for i, samples in enumerate(drawn):
            tops = [x[2].max(initial=-np.inf) for x in samples]
            bounds[i] = max(tops)
            if np.isneginf(bounds[i]):
                continue
            source = samples[tops.index(bounds[i])]
            at = int(source[2].argmax())
            source[2][at] = -np.inf
            having.append(i)
            sources.append(source)
            steps.append(at)
            taken.append([*source[3].get(at, ()), int(source[1][at])])
        if not having:
            return
        lattice, rows, at, seeds = self.lattice, np.arange(len(having)), np.array(steps), self.seeds[having]
        nodes = np.array([x[-1] for x in taken]) // lattice.width
        chances = lattice.given[nodes].astype(np.float64)
        chances[np.repeat(rows, [len(x) for x in taken]), np.concatenate(taken) % lattice.width] = 0
        sums = np.cumsum(chances, axis=1)
        places = (sums <= (uniform(seeds, sample, at, 3) * sums[:, -1])[:, None]).sum(axis=1)
        places = np.where(places < lattice.width, places, chances.argmax(axis=1))
        chances[rows, places] = 0
        turns = nodes * lattice.width + places
        first = np.array([x[0][n] for x, n in zip(sources, steps, strict=True)])
        rest = np.concatenate([np.arange(a, self.first_word[i + 1]) for a, i in zip(first, having, strict=True)])
        free = self.end[rest]
        free[np.searchsorted(rest, first)] = lattice.start(turns)
        words, edges = self.walk(rest, free, sample)
        cuts = np.searchsorted(self.text[words], [*having, len(drawn)])
        new = [(np.concatenate([x[0][:n + 1], words[a:b]]), np.concatenate([x[1][:n], [turn], edges[a:b]]))
               for x, n, turn, a, b in zip(sources, steps, turns, cuts[:-1], cuts[1:], strict=True)]
        sizes = np.array([len(x[0]) for x in new])
        left, before, whole = self.parts(np.repeat(having, sizes), np.concatenate([x[1] for x in new]), bounds, sample)
        heads = np.cumsum(sizes) - sizes
        with np.errstate(divide="ignore"):
            location = before[heads + at] + np.log(chances.sum(axis=1))
        left[heads + at] = gumbel_below(location, bounds[having], uniform(seeds, sample, at, 4))
        for i, (words, edges), low, n, barred, turn in zip(having, new, heads, steps, taken, turns.tolist(), strict=True):
            mine = left[low:low + len(words)]
            mine[:n] = -np.inf  # those parts belong to the sample that this one came from
            drawn[i].append((words, edges, mine, {n: [*barred, turn]}, whole[i]))

    @staticmethod
    def forward(words: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """The edges in reading order: each word's steps reversed."""
        heads = np.flatnonzero(np.diff(words, prepend=-1))
        ends = np.append(heads[1:], len(words))[:len(heads)]
        size = ends - heads
        return edges[np.repeat(heads + ends - 1, size) - np.arange(len(words))]


def piece_ids(edges: np.ndarray, sizes: np.ndarray, lattice: Lattice, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the edges' pieces, and where each text's ids begin and end."""
    ids, ends = lattice.piece.ravel()[edges].astype(np.int32), np.cumsum([0, *sizes])
    unknown = np.flatnonzero(ids == vocabulary.size)  # characters outside the vocabulary, of several bytes
    if len(unknown):
        encoded = [chr(i).encode() for i in lattice.letter[edges[unknown] // lattice.width].tolist()]
        length = np.ones(len(ids), np.int64)
        length[unknown] = [len(x) for x in encoded]
        ends = np.concatenate([[0], np.cumsum(length)])[ends]
        ids = np.repeat(ids, length)
        ids[ids == vocabulary.size] = vocabulary.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
    return ids, ends.astype(np.int32)


def sample_encodings(docs: DataFrame, key: Column, vocabulary: Vocabulary, k: int = SAMPLES,
                     decoded: bool = False) -> DataFrame:
    """k rows for every row of docs: its columns but text, and sample, ids, log_prob, log_inclusion.

    sample counts from 0 in the order drawn.  The scores are natural logarithms.  If decoded,
    text follows, made from the ids.
    """
    spark = docs.sparkSession
    send_package(spark)
    sent = spark.sparkContext.broadcast(vocabulary)
    sampled = SAMPLED + ", text string" * decoded
    new = [f.split()[0] for f in sampled.split(", ")]
    rest = docs.drop("text", *new)
    names = [*rest.columns, *new]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema), sampled])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, seeds = batch.column(0), batch.column(1).to_numpy().view(np.uint64)
            chars = pc.utf8_length(texts).fill_null(0).to_pylist()
            low, size = 0, 0
            for high in range(1, len(texts) + 1):
                size += chars[high - 1]
                if high == len(texts) or size + chars[high] > GROUP_CHARS:
                    search = Search(texts.slice(low, high - low).to_pylist(), seeds[low:high], sent.value)
                    for sample, having, edges, sizes, log_probs, included in search.run(k):
                        ids, ends = piece_ids(edges, sizes, search.lattice, sent.value)
                        rows = pa.Table.from_batches([batch]).slice(low, high - low).take(pa.array(having)).combine_chunks()
                        columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in rows.columns[2:]]
                        encoded = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))
                        yield pa.RecordBatch.from_arrays(
                            [*columns, pa.array(np.full(len(having), sample, np.int32)), encoded, pa.array(log_probs),
                             pa.array(included), *([sent.value.decode(encoded)] if decoded else [])], names)
                    low, size = high, 0

    return docs.select("text", F.xxhash64(key).alias("seed"), *rest.columns).mapInArrow(encode, schema)


def decode(encodings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """encodings with text, the text that ids stand for; null ids give null."""
    send_package(encodings.sparkSession)
    sent = encodings.sparkSession.sparkContext.broadcast(vocabulary)
    rest = encodings.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("text", sent.value.decode(batch.column("ids")))

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema), "text string"])
    return rest.mapInArrow(run, schema)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_encodings(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Sampled encodings of every document, and the digest of the text that each decodes to."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    samples = sample_encodings(docs, F.col("doc_id"), Vocabulary(model_file or default_model()), decoded=True)
    return samples.withColumn("text_sha256", F.sha2("text", 256)).drop("text")
