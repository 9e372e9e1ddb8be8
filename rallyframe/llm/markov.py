"""A hidden Markov language model of a corpus, and the probability that it gives each text.

Latent states emit classes of words (by their last two bytes), and a class emits its words by their counts in the
corpus. So the model's matrices keep their size however many words there are, while the counts cover the whole corpus.
Baum-Welch rounds run over all training documents: each task adds up expected counts, Spark sums them, and only the
sums reach the driver. Scoring is the exact scaled forward recursion over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyframe.llm import blocks, words
from rallyframe.llm.store import keep

#: Classes of words; class 0 is the end of a text.
CLASSES = 1024
#: Tokens that training follows in one piece. A later piece of a text begins in the states' long-run shares, and only
#: true beginnings teach how texts begin; scoring never cuts a text.
TRAIN_CUT = 512
#: Tokens that training holds at a time.
BATCH = 400_000
END = np.uint64(0)


class Model:
    """First-state probabilities, moves between states, and per class the probability of each state emitting it."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit
        # The share of each state in a long text.
        self.usual = np.linalg.matrix_power(move, 1 << 20)[0]

    @classmethod
    def initial(cls, states: int) -> Model:
        """Near-uniform emissions that differ a little by state, and states that tend to stay."""
        emit = np.random.default_rng(7).uniform(0.5, 1.5, (CLASSES, states))
        return cls(np.full(states, 1 / states), np.eye(states) * 0.9 + 0.1 / states, emit / emit.sum(0))

    @classmethod
    def estimated(cls, first: np.ndarray, moves: np.ndarray, emitted: np.ndarray) -> Model:
        emit, moves, first = emitted + 0.01, moves + 0.1, first + 0.1
        return cls(first / first.sum(), moves / moves.sum(1, keepdims=True), emit / emit.sum(0))

    def forward(
        self, classes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, scaled: list | None = None, begins: np.ndarray | None = None
    ) -> np.ndarray:
        """log10 probabilities of class sequences, longest first; ``scaled`` gets (state probabilities, scale) by step.

        ``begins`` tells which sequences begin a text; by default all do.
        """
        before = self.start if begins is None else np.where(begins[:, None], self.start, self.usual)
        total, now = np.zeros(len(sizes)), None
        active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
        for t, n in enumerate(active.tolist()):
            now = self.emit[classes[starts[:n] + t]] * (before if now is None else now[:n] @ self.move)
            scale = now.sum(1)
            now = now / scale[:, None]
            total[:n] += np.log10(scale)
            if scaled is not None:
                scaled.append((now, scale))
        return total

    def expected(self, classes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected counts of the states that begin texts, of moves and of emissions over class sequences, longest first."""
        scaled, states = [], len(self.start)
        self.forward(classes, starts, sizes, scaled, begins)
        moves, back, seen, weight = np.zeros((states, states)), np.ones((0, states)), [], []
        for t in range(len(scaled) - 1, -1, -1):
            now, _ = scaled[t]
            back = np.concatenate([back, np.ones((len(now) - len(back), states))])
            weight.append(now * back)
            seen.append(classes[starts[: len(now)] + t])
            if t:
                back = self.emit[seen[-1]] * back / scaled[t][1][:, None]
                moves += scaled[t - 1][0][: len(now)].T @ back
                back = back @ self.move.T
        first, seen, weight = weight[-1][begins].sum(0), np.concatenate(seen), np.concatenate(weight)
        return first, moves * self.move, np.stack([np.bincount(seen, weight[:, s], CLASSES) for s in range(states)], 1)


def held_out(key: object, fold: tuple[int, int]) -> bool:
    return key is not None and crc32(str(key).encode()) % fold[0] == fold[1]


def longest_first(sizes: np.ndarray, *others: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(-sizes, kind="stable")
    return [x[order] for x in (sizes, *others)]


def round_of(model: Model, packed: DataFrame) -> Model:
    """One Baum-Welch round over the training documents of all blocks."""
    states = len(model.start)
    sums = [f"s{n}" for n in range(states)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES + states + 1, states))
        for batch in batches:
            for body in batch.column(0):
                keys, held, sizes, places, classes, _ = blocks.unsqueeze(body.as_py())
                seen, ends = classes[blocks.unsqueeze_numbers(places)], np.cumsum(sizes)
                cuts = [np.arange(end - size, end, TRAIN_CUT) for end, size, h in zip(ends, sizes, held, strict=True) if not h]
                if not cuts:
                    continue
                cuts = np.concatenate(cuts)
                of = np.searchsorted(ends, cuts, side="right")
                lengths, begins = np.minimum(cuts + TRAIN_CUT, ends[of]) - cuts, cuts == ends[of] - np.asarray(sizes)[of]
                for n in range(0, len(cuts), BATCH // TRAIN_CUT * 2):
                    part = slice(n, n + BATCH // TRAIN_CUT * 2)
                    long, starts, true = longest_first(lengths[part], cuts[part], begins[part])
                    first, moves, emitted = model.expected(seen, starts, long, true)
                    total += np.concatenate([emitted, moves, first[None]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T)], ["place", *sums])

    counts = packed.where("bucket < 0").select("body").mapInArrow(run, "place long, " + ", ".join(f"{s} double" for s in sums))
    found = np.array([r[1:] for r in counts.groupBy("place").agg(*(F.sum(s) for s in sums)).orderBy("place").collect()], float)
    return Model.estimated(found[-1], found[CLASSES:-1], found[:CLASSES])


def count_tokens(docs: DataFrame, fold: tuple[int, int], key: str, text: str) -> DataFrame:
    """Blocks of documents as numbered tokens, with the count of each token in all training documents."""
    buckets = np.uint64(blocks.bucket_count(docs.sparkSession))

    def pack(block: int, keys: list, texts: list[str]) -> pa.Table:
        hashes, sizes, tails = words.word_hashes([t.encode().lower() for t in texts])
        ends = np.cumsum(sizes)
        hashes, sizes = np.insert(hashes, ends, END), sizes + 1  # the end of each text is a token too
        classes = np.insert(1 + words.mix(tails.astype(np.uint64)) % np.uint64(CLASSES - 1), ends, 0).astype(np.uint16)
        held = [held_out(k, fold) for k in keys]
        known, first, places = np.unique(hashes, return_index=True, return_inverse=True)
        order = np.argsort(-np.bincount(places, minlength=len(known)), kind="stable")  # frequent tokens: small numbers
        rank = np.empty(len(known), np.uint32)
        rank[order] = np.arange(len(known), dtype=np.uint32)
        places, known, classes = rank[places], known[order], classes[first[order]]
        counts = np.bincount(places, ~np.repeat(held, sizes), len(known)).astype(np.uint32)
        at = (words.mix(known) % buckets).astype(np.int64)
        body = blocks.squeeze(keys, held, sizes, blocks.squeeze_numbers(places), classes, at.astype(np.uint32))
        return blocks.messages(block, body, ((b, blocks.squeeze(*map(blocks.squeeze_numbers, x))) for b, *x in blocks.split_by_bucket(at, known, counts, classes)))

    def total(bodies: list[bytes]) -> list[bytes]:
        asked = [tuple(map(blocks.unsqueeze_numbers, blocks.unsqueeze(b))) for b in bodies]
        tokens, counts, classes = (np.concatenate(x) for x in zip(*asked, strict=True))
        known, first, places = np.unique(tokens, return_index=True, return_inverse=True)
        sums = np.bincount(places, counts)
        # With the first answer: tokens and distinct tokens of the bucket by class, over training documents.
        by_class = np.stack([np.bincount(classes[first], x, CLASSES) for x in (sums, sums > 0)]).astype(np.int64)
        answers = np.split(sums[places].astype(np.uint64), np.cumsum([len(t) for t, _, _ in asked])[:-1])
        return [blocks.squeeze(blocks.squeeze_numbers(a), None if n else by_class) for n, a in enumerate(answers)]

    return blocks.answer(blocks.pack(docs.select(key, text), pack), total)


def totals(counted: DataFrame) -> np.ndarray:
    """Tokens and distinct tokens of each class over all training documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, CLASSES), np.int64)
        for batch in batches:
            for body in batch.column(0):
                found = blocks.unsqueeze(body.as_py())[1]
                total += 0 if found is None else found
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), *map(pa.array, total)], ["class", "n", "v"])

    sums = counted.where("bucket >= 0").select("body").mapInArrow(run, "class long, n long, v long").groupBy("class").agg(F.sum("n"), F.sum("v"))
    out = np.zeros((2, CLASSES), np.int64)
    for c, n, v in sums.collect():
        out[:, c] = n, v
    return out


def score_texts(docs: DataFrame, states: int = 6, rounds: int = 6, fold: tuple[int, int] = (7, 2), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score whole texts by a hidden Markov model learnt from all documents but those held out.

    Held out are documents whose CRC-32 of the key as text leaves ``fold[1]`` divided by ``fold[0]``. Tokens are runs
    of characters other than ASCII white space, A-Z in lower case, and one end for each text; a NULL or empty text is
    just its end. Returns ``key``, ``held_out``, ``n_tokens``, ``n_known`` (tokens met in training), ``train_tokens``,
    ``base_score`` (unigram probability with one added to each count) and ``score`` (the model's), both log10, one row
    for each row of ``docs``. A NULL key is never held out. Other columns are ignored.
    """
    counted = keep(count_tokens(docs, fold, key, text))
    model = Model.initial(states)
    for _ in range(rounds if not counted.isEmpty() else 0):
        model = round_of(model, counted)
    n, v = totals(counted)
    tokens, distinct = int(n.sum()), int(v.sum())
    in_class = np.log10(n + v + 1)
    kind = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64()}[docs.schema[key].dataType.simpleString()]

    def finish(block: int, body: bytes, answers: list[bytes]) -> pa.Table:
        keys, held, sizes, places, classes, at = blocks.unsqueeze(body)
        places, counts = blocks.unsqueeze_numbers(places), np.empty(len(at))
        counts[np.argsort(at, kind="stable")] = np.concatenate([blocks.unsqueeze_numbers(blocks.unsqueeze(a)[0]) for a in answers])
        ends, seen, log = np.cumsum(sizes), classes[places], np.log10(counts + 1)
        first = ends - sizes
        base = np.add.reduceat(log[places], first)
        order = np.argsort(-sizes, kind="stable")
        score = np.empty(len(sizes))
        score[order] = model.forward(seen, first[order], sizes[order])
        score += np.add.reduceat((log - in_class[classes])[places], first)
        columns = [pa.array(held), pa.array(sizes, pa.int64()), pa.array(np.add.reduceat((counts > 0)[places].astype(np.int64), first))]
        columns += [pa.array(np.full(len(keys), tokens)), pa.array(base - sizes * np.log10(tokens + distinct + 1)), pa.array(score)]
        return pa.table([pa.array(keys, kind), *columns], names=[key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.unpack(counted, finish, schema)
