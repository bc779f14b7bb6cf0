"""Find passages that repeat across documents, exactly or nearly, and cut all but the first.

Under a hash, one position is the smallest of every stretch between the nearest smaller
positions on either side: a node of the Cartesian tree over the hashes. Such a compact
window stands for all stretches that share this min-hash, so two texts that hold the same
passage have a window with the same smallest shingle, whatever surrounds the passage.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.flat_text import FlatTexts, mixed, windows
from starmart.llm.storage import discard, map_text, prepare_workers, small_slices, sorted_groups, stored

WIDTH, HASHES = 5, 4
FACTORS = np.random.default_rng(97).integers(0, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
#: Places in a slice of texts fit into the low bits of a hash; a window is followed this far to each side.
PLACE_BITS, REACH = np.uint64(28), 4096
#: Shingles before or behind a window's smallest one that must be equal for a second comparison: 15 words with the centre's.
RUN = 10
#: So many windows of one signature are compared with so many others at a time.
BLOCK = 4096
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def compact_windows(values: np.ndarray, text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The compact windows of at least ``least`` positions: centre, and how far each reaches left and right.

    A window of that size exists exactly around the smallest position of some stretch of
    ``least`` positions, so a sliding minimum finds all centres. The reach comes from minima
    over stretches of doubling length.
    """
    n = len(values)
    if n < least:
        return (np.zeros(0, np.int64),) * 3
    ranked = values >> PLACE_BITS << PLACE_BITS | np.arange(n, dtype=np.uint64)
    levels = [ranked]
    while 2 << len(levels) - 1 <= min(n, REACH):
        half = 1 << len(levels) - 1
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    top = least.bit_length() - 1
    lowest = np.minimum(levels[top][: n - least + 1], levels[top][least - (1 << top) :][: n - least + 1])
    inside = text[: n - least + 1] == text[least - 1 :]
    centres = np.unique(lowest[inside] & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    own, of = ranked[centres], text[centres]
    first, last = np.searchsorted(text, of), np.searchsorted(text, of, "right")
    left, right = centres.copy(), centres + 1
    for level in range(len(levels) - 1, -1, -1):
        size, table = 1 << level, levels[level]
        fits = right + size <= last
        grows = fits & (table[np.where(fits, right, 0)] > own)
        right = np.where(grows, right + size, right)
        fits = left - size >= first
        grows = fits & (table[np.where(fits, left - size, 0)] > own)
        left = np.where(grows, left - size, left)
    return centres, centres - left, right - 1 - centres


def sketch_windows(docs: DataFrame, id_col: str, text_col: str, least: int) -> DataFrame:
    """Per document its number of words, a hash of all of them, and its compact windows.

    A window is its signature (which hash, and the smallest shingle) and one number that
    holds the centre and the reach on either side.
    """

    def make():
        def sketch(column: pa.Array) -> list:
            texts = FlatTexts(column, lower=True)
            words, text = texts.words()
            counts = np.bincount(text, minlength=texts.n)
            place = np.arange(len(words)) - np.r_[0, np.cumsum(counts)][text]
            whole = np.zeros(texts.n, np.uint64)
            np.add.at(whole, text, mixed(words + mixed(place.astype(np.uint64))))
            found, at = windows(words, text, WIDTH)
            of, signs, spans = text[at], [], []
            # In a run of repeated words every shingle would be a centre; the window of its first holds them all.
            again = np.zeros(len(found), bool)
            for back in range(1, WIDTH + 1):
                again[back:] |= (found[back:] == found[:-back]) & (of[back:] == of[:-back])
            for i, factor in enumerate(FACTORS):
                held = compact_windows(found * factor, of, least)
                centre, left, right = (x[~again[held[0]]] for x in held)
                signs.append(mixed(found[centre] + np.uint64(i)).view(np.int64))
                spans.append((at[centre], place[at[centre]] << 32 | left << 16 | right))
            of = np.concatenate([text[a] for a, _ in spans])
            order = np.argsort(of, kind="stable")
            cuts = np.cumsum(np.bincount(of, minlength=texts.n))[:-1]
            sign, span = np.concatenate(signs)[order], np.concatenate([s for _, s in spans])[order]
            return [counts, whole.view(np.int64), np.split(sign, cuts), np.split(span, cuts)]

        return sketch

    return map_text(docs, text_col, [id_col], "n_words long, whole long, signs array<long>, spans array<long>", make)


def repeated_runs(matched: np.ndarray, least: int, similarity: float) -> list[tuple[int, int]]:
    """The longest stretches of at least ``least`` shingles that occur in the other text, as starts and ends.

    Of n shingles m may match if m / (2n - m), the similarity of two passages of that size, is
    high enough; it doesn't matter where the changed words stand. After the longest stretch,
    what lies before and behind it is searched again.
    """
    same, union = Fraction(similarity).limit_denominator(1000).as_integer_ratio()
    gain, loss = union - same, 2 * same
    total = np.r_[0, np.cumsum(np.where(matched, gain, -loss))]
    runs, parts = [], [(0, len(matched))]
    while parts:
        low, high = parts.pop()
        starts = low + np.flatnonzero(matched[low:high])
        if len(starts) * (gain + loss) < least * loss:
            continue
        # A stretch is similar enough if the sum doesn't fall from its start to its end.
        highest = np.maximum.accumulate(total[starts + 1][::-1])[::-1]
        ends = starts[np.searchsorted(-highest, -total[starts], "right") - 1] + 1
        best = np.argmax(ends - starts)
        first, end = int(starts[best]), int(ends[best])
        if end - first >= least:
            runs.append((first, end))
            parts += [(low, first), (end, high)]
    return sorted(runs)


def around_windows(windows_of: DataFrame, docs: DataFrame, reach: int, added: str, build: Callable, id_col: str, text_col: str) -> DataFrame:
    """What ``build`` makes of the shingles up to ``reach`` to each side of each window's centre.

    ``windows_of`` has ``_id``, the signature ``sign`` under which the window meets others, its ``own`` signature, its
    ``place`` and whether it ``seeks``. ``build`` gets a dict of these as arrays, with the number of the text in
    ``row``, and a matrix of shingles, 0 where the text ends. It returns the rows it chooses and their columns.
    """
    per_text = windows_of.groupBy("_id").agg(*(F.collect_list(c).alias(f"{c}_list") for c in ("sign", "own", "place", "seeks")))
    texts = docs.select(F.col(id_col).alias("_t"), F.col(text_col).alias("text")).where("text is not null")
    given = texts.join(per_text.hint("shuffle_hash"), F.col("_t") == F.col("_id")).select("_id", "text", "sign_list", "own_list", "place_list", "seeks_list")
    schema = T.StructType([given.schema["_id"], *T.StructType.fromDDL(added).fields])
    prepare_workers(docs.sparkSession)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches, "text"):
            found, _, of = _shingle_places(part.column("text"))
            counts = np.diff(np.searchsorted(of, np.arange(part.num_rows + 1)))
            held = {c: part.column(f"{c}_list").flatten().to_numpy(zero_copy_only=False) for c in ("sign", "own", "place", "seeks")}
            row = held["row"] = np.repeat(np.arange(part.num_rows), pc.list_value_length(part.column("sign_list")).to_numpy())
            first, place = np.r_[0, np.cumsum(counts)][row], held["place"]
            # Of several texts with one id, only some hold the window.
            here = np.flatnonzero(place < counts[row])
            centre = found[(first + place)[here]]
            here = here[np.any([mixed(centre + np.uint64(i)).view(np.int64) == held["own"][here] for i in range(HASHES)], axis=0)]
            here = here[np.argsort(~held["seeks"][here], kind="stable")]
            for some in np.split(here, range(2000, len(here), 2000)):
                at = place[some][:, None] + np.arange(-reach, reach + 1)
                inside = (at >= 0) & (at < counts[row[some]][:, None])
                shingles = np.where(inside, found[np.where(inside, first[some][:, None] + at, 0)], 0)
                chosen, columns = build({name: values[some] for name, values in held.items()}, shingles)
                yield pa.RecordBatch.from_arrays([part.column("_id").take(pa.array(row[some][chosen])), *columns], names=schema.names)

    return given.mapInArrow(look, schema)


def runs_beside(held: dict[str, np.ndarray], shingles: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Two new signatures for each window: its centre with the ``RUN`` shingles before it, and with those behind it."""
    weights = mixed(np.arange(1, RUN + 2, dtype=np.uint64)) | np.uint64(1)
    chosen, signs = [], []
    for side in (shingles[:, : RUN + 1], shingles[:, RUN:]):
        whole = np.flatnonzero((side != 0).all(axis=1))
        chosen.append(whole)
        signs.append(mixed((side[whole] * weights).sum(axis=1)).view(np.int64))
    chosen = np.concatenate(chosen)
    return chosen, [pa.array(np.concatenate(signs)), *(pa.array(held[c][chosen]) for c in ("own", "place", "seeks"))]


def surroundings(held: dict[str, np.ndarray], shingles: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The shingles around each window in 16 bits each; windows of one text and signature with the same ones become one.

    That tells the few shingles of two windows apart; whole texts are compared later.
    """
    around = np.where(shingles != 0, shingles % np.uint64(65535) + np.uint64(1), 0).astype(np.uint16).view(np.int16)
    places = mixed(np.arange(1, around.shape[1] + 1, dtype=np.uint64))
    key = mixed((around.astype(np.uint64) * places).sum(axis=1) + mixed(held["sign"].view(np.uint64) + held["row"].astype(np.uint64)))
    _, one = np.unique(key, return_index=True)
    lists = pa.ListArray.from_arrays(np.arange(len(one) + 1, dtype=np.int32) * around.shape[1], around[one].ravel())
    return one, [pa.array(held["sign"][one]), pa.array(held["seeks"][one]), lists]


def keys_of_ends(around: np.ndarray, group: np.ndarray, size: int, moved: bool) -> np.ndarray:
    """Keys of the places at which two windows of a group agree if they share a stretch around their centres.

    A shared stretch of ``size`` shingles reaches some way to the left of the centre and the rest of
    its length to the right. At most one word in it differs, which spoils five neighbouring shingles and may
    move the rest by one. So two shingles near the ends are equal, or those six places further in.
    With ``moved`` a window has the keys of all moves, and finds the windows that have them without.
    """
    centre, step = around.shape[1] // 2, size // 4
    moves = ((0, 0), (-1, 0), (1, 0), (0, -1), (0, 1)) if moved else ((0, 0),)
    weights, keys = mixed(np.arange(1, 4, dtype=np.uint64)) | np.uint64(1), []
    value, own = around.view(np.uint16).astype(np.uint64), mixed(group.astype(np.uint64) + np.uint64(1))
    for slot, (left, inner, outer) in enumerate(product(range(0, size, step), (0, WIDTH + 1), (0, WIDTH + 1))):
        first, last = centre - left + inner, centre - left + size - step - outer
        for a, b in ((value[:, first + i], value[:, last + j]) for i, j in moves):
            key = mixed(a * weights[0] + b * weights[1] + np.uint64(slot) * weights[2] + own)
            # Where a text ends there is nothing to agree on.
            keys.append(np.where((a != 0) & (b != 0), key, np.uint64(moved)))
    return np.stack(keys, axis=1)


def several_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 20_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The groups of :func:`sorted_groups`, many small ones at a time, with each row's group number."""
    waiting, held = [], 0
    for group in sorted_groups(batches, keys):
        waiting.append(group)
        held += group.num_rows
        if held >= rows:
            yield pa.concat_tables(waiting).combine_chunks(), np.repeat(np.arange(len(waiting)), [g.num_rows for g in waiting])
            waiting, held = [], 0
    if waiting:
        yield pa.concat_tables(waiting).combine_chunks(), np.repeat(np.arange(len(waiting)), [g.num_rows for g in waiting])


def holders_in_blocks(least: int, similarity: float):
    """For a task: pairs of a document that seeks and an earlier one, from rows sorted by signature and pair of blocks.

    A seeking window is compared with earlier documents' windows that agree with it near both ends of some
    stretch. Of those that share a passage with it, as many are taken as add something to what the others share.
    """

    share = 2 * similarity / (1 + similarity)
    # A shared passage has a stretch of this length with no more than one changed word.
    size = min(least, int(2 * WIDTH / (1 - share + 1e-9)) - 1)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where = np.full(1 << 16, -1)
        for table, group in several_groups(batches, ["sign", "low", "high"]):
            around = np.asarray(table["around"].combine_chunks().flatten()).reshape(table.num_rows, -1)
            ids, pairs = table["_id"].combine_chunks(), set()
            _, rank = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)
            seekers, holders = (np.flatnonzero(table[c].to_numpy()) for c in ("seeker", "holder"))
            held = keys_of_ends(around[holders], group[holders], size, False)
            order = np.argsort(held, axis=None, kind="stable")
            held, holder = held.ravel()[order], holders[order // held.shape[1]]
            probes = keys_of_ends(around[seekers], group[seekers], size, True)
            low, high = (np.searchsorted(held, probes, side) for side in ("left", "right"))
            codes = around.view(np.uint16)
            for i, start, end in zip(seekers, low, high):
                hit = np.flatnonzero(end > start)
                if not len(hit):
                    continue
                earlier = np.unique(np.concatenate([holder[start[k] : end[k]] for k in hit]))
                earlier = earlier[rank[earlier] < rank[i]]
                if not len(earlier):
                    continue
                earlier = earlier[np.argsort(rank[earlier], kind="stable")]
                where[codes[i]] = np.arange(around.shape[1])
                hits, same = where[codes[earlier]], where[codes[i]]
                where[codes[i]] = -1
                matched = np.zeros((len(earlier), around.shape[1] + 1), bool)
                matched[np.arange(len(earlier))[:, None], hits] = True
                matched = matched[:, same] & (around[i] != 0)
                # The running sum of repeated_runs, for all holders at once.
                total = np.cumsum(np.where(matched, 1 - share, -share), axis=1)
                total = np.c_[np.zeros(len(total)), total]
                enough = np.flatnonzero((total[:, least:] >= np.minimum.accumulate(total[:, :-least], axis=1) - 1e-6).any(axis=1))
                if not len(enough):
                    continue
                # Of holders that share the same places the earliest is enough.
                _, one = np.unique(np.packbits(matched[enough], axis=1), axis=0, return_index=True)
                enough = enough[np.sort(one)]
                covered = np.zeros(around.shape[1], bool)
                for k in enough[np.argsort(-matched[enough].sum(axis=1), kind="stable")]:
                    if (matched[k] & ~covered).any():
                        for a, b in repeated_runs(matched[k], least, similarity):
                            if not covered[a:b].all():
                                covered[a:b] = True
                                pairs.add((int(i), int(earlier[k])))
            if pairs:
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(x)) for x in zip(*sorted(pairs))], names=["_id", "source"])

    return look


def other_holders(met: DataFrame, found: DataFrame, docs: DataFrame, least: int, similarity: float, id_col: str, text_col: str) -> DataFrame:
    """Pairs of documents that share a passage which the first holder of its signature doesn't have.

    ``met`` has the windows of every shared signature, ``found`` the passages known so far. Windows
    outside of these seek among all that have the same words beside their smallest shingle: a passage
    as similar as asked for has few changed words, so at least one side of some window is unchanged.
    """
    passages = found.groupBy(F.col("_id").alias("_p")).agg(F.collect_set(F.struct("first_word", "n_words")).alias("spans"))
    place = F.shiftright("span", 32)
    known = F.exists("spans", lambda s: (s["first_word"] <= place) & (place < s["first_word"] + s["n_words"]))
    placed = met.select("_id", "sign", "source", "span").join(passages.hint("shuffle_hash"), F.col("_id") == F.col("_p"), "left")
    seeks = (F.col("_id") > F.col("source")) & ~F.coalesce(known, F.lit(False))
    placed = stored(placed.select("_id", "sign", "span", seeks.alias("seeks")), "substring_dedup")

    def sought(rows: DataFrame) -> DataFrame:
        """The rows of signatures under which a seeking document has an earlier one to meet."""
        last = F.max(F.when(F.col("seeks"), F.col("_id")))
        open_signs = rows.groupBy(F.col("sign").alias("_sign")).agg(F.min("_id").alias("_first"), last.alias("_last")).where("_first < _last")
        return rows.join(open_signs.select("_sign"), F.col("sign") == F.col("_sign"), "left_semi")

    single = sought(placed).select("_id", "sign", F.col("sign").alias("own"), F.shiftright("span", 32).alias("place"), "seeks")
    exact = around_windows(single, docs, RUN, "sign long, own long, place long, seeks boolean", runs_beside, id_col, text_col)
    exact = stored(exact, "substring_dedup")
    discard(placed)
    every_window = around_windows(sought(exact), docs, least * 3 // 2, "sign long, seeks boolean, around array<smallint>", surroundings, id_col, text_col)
    every_window = stored(every_window.withColumn("same", F.xxhash64("sign", "around")), "substring_dedup")
    discard(exact)
    # Of documents with the same surroundings the first stands for all; the others have it as their source.
    first = F.min(F.struct("_id", (~F.col("seeks")).alias("settled"), "sign", "around"))
    around = stored(every_window.groupBy("same").agg(first.alias("first")).select("same", "first.*").withColumn("seeks", ~F.col("settled")), "substring_dedup")
    alike = every_window.where("seeks").select("_id", "same").join(around.select("same", F.col("_id").alias("source")), "same").where("_id > source")
    alike = stored(alike.select("_id", "source").distinct(), "substring_dedup")
    discard(every_window)

    count = lambda condition: F.ceil(F.count_if(condition) / BLOCK).cast("int")
    sizes = around.groupBy(F.col("sign").alias("_sign")).agg(count(F.col("seeks")).alias("lows"), count(F.lit(True)).alias("highs")).where("lows > 0")
    sized = around.join(sizes, F.col("sign") == F.col("_sign"))
    own = lambda blocks: F.pmod(F.xxhash64("_id", "around"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    role = lambda seeker: (F.lit(seeker).alias("seeker"), F.lit(not seeker).alias("holder"))
    seekers = sized.where("seeks").select("_id", "sign", "around", own("lows").alias("low"), every("highs").alias("high"), *role(True))
    holders = sized.select("_id", "sign", "around", every("lows").alias("low"), own("highs").alias("high"), *role(False))
    dealt = seekers.union(holders).repartition("sign", "low", "high").sortWithinPartitions("sign", "low", "high")
    pairs = T.StructType([met.schema["_id"], T.StructField("source", met.schema["_id"].dataType)])
    return dealt.mapInArrow(holders_in_blocks(least, similarity), pairs).union(alike).distinct()


def compared(pairs: DataFrame, docs: DataFrame, least: int, similarity: float, id_col: str, text_col: str) -> DataFrame:
    """The passages that ``_id`` shares with ``source``, from the whole texts of each pair."""
    named = pairs.select("_id").union(pairs.select("source")).distinct().withColumnRenamed("_id", "_n")
    texts = docs.select(F.col(id_col).alias("_t"), F.col(text_col).alias("text")).join(named.hint("shuffle_hash"), F.col("_t") == F.col("_n"), "left_semi")
    texts = stored(texts, "substring_dedup")
    prepare_workers(docs.sparkSession)
    schema = T.StructType([pairs.schema["_id"], *T.StructType.fromDDL("first_word long, n_words long").fields, pairs.schema["source"]])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches, "text"):
            (mine, at, of), (theirs, _, pair) = (_shingle_places(part.column(c)) for c in ("text", "source_text"))
            matched = np.isin(mine ^ mixed(of.astype(np.uint64)), theirs ^ mixed(pair.astype(np.uint64)))
            cuts = np.searchsorted(of, np.arange(part.num_rows + 1))
            found = [
                (i, int(at[cuts[i] + a]), b - a + WIDTH - 1)
                for i in range(part.num_rows)
                for a, b in repeated_runs(matched[cuts[i] : cuts[i + 1]], least, similarity)
            ]
            if found:
                row, first, n = (pa.array(c, pa.int64()) for c in zip(*found))
                yield pa.RecordBatch.from_arrays([part.column("_id").take(row), first, n, part.column("source").take(row)], names=schema.names)

    both = pairs.join(texts, F.col("_id") == F.col("_t")).select("_id", "source", "text")
    both = both.join(texts.select(F.col("_t").alias("_o"), F.col("text").alias("source_text")), F.col("source") == F.col("_o"))
    return both.select("_id", "source", "text", "source_text").mapInArrow(compare, schema)


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document (by id) holds too.

    One row per passage: the document, ``first_word`` (from 0), ``n_words`` and ``source_id``,
    the earlier document. Words are compared with A-Z lower-cased; near-duplicate passages
    share 5-word shingles with the given Jaccard similarity. Texts that are NULL or shorter
    have none, nor do rows without an id, and no other row has them as its source. Rows that
    share an id count as one document with several texts.

    All windows with one signature meet the first of them. A pair of documents goes on to the
    comparison of whole texts if windows of two hashes agree and overlap. Windows that lie in
    none of the passages found so meet all earlier windows with the same words before or behind
    the smallest shingle.
    """
    least = min_words - WIDTH + 1
    docs = docs.where(F.col(id_col).isNotNull())
    sketches = stored(sketch_windows(docs, id_col, text_col, least).withColumnRenamed(id_col, "_id"), "substring_dedup")
    rows = sketches.select("_id", F.inline(F.arrays_zip("signs", "spans"))).toDF("_id", "sign", "span")
    firsts = rows.groupBy("sign").agg(F.min(F.struct("_id", "span")).alias("first"), F.max("_id").alias("_last"))
    firsts = firsts.where("first._id != _last").select(F.col("sign").alias("_sign"), F.col("first._id").alias("source"), F.col("first.span").alias("other"))
    met = stored(rows.join(firsts, F.col("sign") == F.col("_sign")).drop("_sign"), "substring_dedup")
    reach = lambda side: F.least(*(F.shiftright(c, side).bitwiseAND(0xFFFF) for c in ("span", "other")))
    agree = met.where((F.col("_id") > F.col("source")) & (reach(16) + reach(0) + 1 >= least))
    pairs = agree.groupBy("_id", "source").agg(F.count_distinct("sign").alias("agree")).where("agree > 1").select("_id", "source")
    facts = sketches.select(F.col("_id").alias("_k"), "n_words", "whole")
    of_source = facts.select(F.col("_k").alias("_s"), F.col("whole").alias("_whole"))
    known = stored(pairs.join(facts, F.col("_id") == F.col("_k")).join(of_source, F.col("source") == F.col("_s")), "substring_dedup")
    discard(sketches)
    copies = known.where("whole = _whole").select("_id", F.lit(0).cast("long").alias("first_word"), "n_words", "source")
    # A copy needs no other comparison than with the text it copies.
    copied = copies.select(F.col("_id").alias("_c")).distinct()
    others = stored(known.join(copied, F.col("_id") == F.col("_c"), "left_anti").select("_id", "source"), "substring_dedup")

    found = stored(copies.union(compared(others, docs, least, similarity, id_col, text_col)), "substring_dedup")
    more = other_holders(met, found, docs, least, similarity, id_col, text_col)
    more = stored(more.join(others.hint("shuffle_hash"), ["_id", "source"], "left_anti"), "substring_dedup")
    discard(met, known, others)
    return found.union(compared(more, docs, least, similarity, id_col, text_col)).toDF(id_col, "first_word", "n_words", "source_id")


def _shingle_places(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every shingle with its first word's place in its text, and the text's number."""
    texts = FlatTexts(column, lower=True)
    words, text = texts.words()
    found, at = windows(words, text, WIDTH)
    return found, at - np.searchsorted(text, text[at]), text[at]


def without_passages(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given runs of words (first word, number of words); runs may overlap."""
    words = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for first, n in sorted(spans):
        start, end = words[first][0], words[first + n - 1][1]
        if end > at:
            kept.append(text[at : max(start, at)])
            at = end
    return "".join([*kept, text[at:]]).strip()


def drop_repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every repeated passage cut from all documents but the first that holds it.

    Documents of which no word is left are dropped; all others, and all columns, stay.
    """
    found = repeated_passages(docs, min_words, similarity, id_col, text_col)
    spans = found.groupBy(F.col(id_col).alias("_p")).agg(F.collect_set(F.struct("first_word", "n_words")).alias("_spans"))
    joined = docs.join(stored(spans, "substring_dedup").hint("shuffle_hash"), F.col(id_col) == F.col("_p"), "left")
    prepare_workers(docs.sparkSession)

    @F.udf("string", useArrow=True)
    def cut(text: str | None, spans: list | None) -> str | None:
        return without_passages(text, [(s["first_word"], s["n_words"]) for s in spans]) if spans else None

    # Python gets only the texts that change.
    changed = F.when(F.col("_spans").isNotNull(), F.col(text_col))
    rest = F.when(F.col("_spans").isNull(), F.col(text_col)).otherwise(cut(changed, "_spans"))
    done = joined.withColumn("_rest", rest).where(F.col("_spans").isNull() | (F.col("_rest") != ""))
    return done.withColumn(text_col, F.col("_rest")).select(*docs.columns)


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of 50 words or more that an earlier document holds too."""
    return repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
