"""Find benchmark items inside training texts, even where single words were replaced.

A spaced seed hashes the words at the marked places of a window and ignores the
others, so a replaced word at an ignored place leaves the hash as it is; the masks
ignore different places.  The seeds of the benchmark meet those of the texts in a
join.  Two bitmaps of a fixed ``2 ** SLOT_BITS`` entries, broadcast beforehand, spare
nearly all seeds of clean texts from entering it.

A phrase may stand in many texts and many items without being a leak.  Each seed therefore
carries a byte for each of the words around it, and a text's seed meets the items in
blocks: only items with enough equal words around the hit become pairs.  Those are then
compared place by place on their full texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.batches import slices, texts_of
from statlake.llm.shingles import combine, hash_words
from statlake.operators.joins import join_checked
from statlake.session import checkpoint_root
from statlake.sources.tables import read_table

OVERLAP_WORDS = 13
#: Windows of words; those at a 0 are ignored. Wherever a fifth of the words in a run of
#: OVERLAP_WORDS or more are replaced, one mask fits between them.
MASKS = ("1101111", "11101000011", "1111011")
#: The same for shorter benchmark items; those of fewer than five words are searched as exact phrases.
SHORT_MASKS = ("1111", "11101", "11011", "10111")
PHRASE_MASKS = ("", "1", "11", "111", "1111")
EQUAL_PERCENT = 80
SLOT_BITS = 20
#: Words on each side of a seed's first. Every run with enough equal words has a part of
#: OVERLAP_WORDS to twice as many less one that has enough too, and a seed in it sees all of that part.
AROUND = 2 * OVERLAP_WORDS - 2
#: Items with the same seed that one row brings before a text.
BLOCK_ITEMS = 64
ROWS_AT_ONCE = 10_000

# ASCII characters that are neither letters nor digits separate words.
_WORDS_ONLY = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str) -> np.ndarray:
    """Hashes of a text's lower-cased words, without punctuation."""
    return hash_words(text.lower().encode().translate(_WORDS_ONLY).split())


def seeds_of(words: np.ndarray, mask: str) -> np.ndarray:
    """The seed of every window of the mask's length."""
    n = len(words) - len(mask) + 1
    places = [i for i, c in enumerate(mask) if c == "1"]
    if n <= 0:
        return np.zeros(0, np.uint64)
    return combine([words[i:i + n] for i in places]) ^ np.uint64(int(mask, 2))


def _slots(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries of a seed in the two bitmaps."""
    low = np.uint64((1 << SLOT_BITS) - 1)
    return (seeds & low).astype(np.int64), (seeds >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def masks_for(words: int) -> tuple[str, ...]:
    """The masks that find a benchmark item of so many words."""
    if words < len(PHRASE_MASKS):
        return PHRASE_MASKS[words:words + 1] if words else ()
    return SHORT_MASKS if words < OVERLAP_WORDS else MASKS


def surroundings(words: np.ndarray, filler: int) -> np.ndarray:
    """For each place a row of bytes: the words around it, and ``filler`` beyond the text's ends."""
    read = (words % np.uint64(254)).astype(np.uint8) + np.uint8(2)
    return np.lib.stride_tricks.sliding_window_view(
        np.pad(read, AROUND, constant_values=filler), 2 * AROUND + 1) if len(words) else np.zeros((0, 2 * AROUND + 1), np.uint8)


def may_leak(text: np.ndarray, item: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Whether rows of surroundings have an alike run of the needed length across their middle."""
    gain = np.zeros((len(text), text.shape[1] + 1), np.int32)
    np.cumsum(np.where(text == item, 100 - EQUAL_PERCENT, -EQUAL_PERCENT), axis=1, out=gain[:, 1:])
    best = np.maximum.accumulate(gain[:, ::-1], axis=1)[:, ::-1]  # the highest from each end on
    found, rows = np.zeros(len(text), bool), np.arange(len(text))
    for start in range(AROUND + 1):
        found |= best[rows, np.maximum(AROUND + 1, start + needed)] >= gain[:, start]
    return found


def _seed_rows(texts: DataFrame, maps) -> DataFrame:
    """The windows of each item, or those windows of texts that the bitmaps let through.

    Columns: seed, id, place, mask, needed (words of a leak of this item) and around.
    """
    filler = 0 if maps is None else 1

    def rows(found):
        seeds, ids, places, masks, needed, around = zip(*found, strict=True)
        n = list(map(len, seeds))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(seeds).view(np.int64)), pa.array(np.repeat(ids, n)), pa.array(np.concatenate(places)),
             pa.array(np.repeat(masks, n).tolist(), pa.string()), pa.array(np.repeat(needed, n)),
             pa.array(map(bytes, np.concatenate(around)), pa.binary())],
            ["seed", "id", "place", "mask", "needed", "around"])

    def run(batches):
        for batch in slices(batches):
            found, held = [], 0
            for i, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words = words_of(text)
                around = None  # few texts need it
                for mask in masks_for(len(words)) if maps is None else maps.value[2]:
                    seeds = seeds_of(words, mask)
                    at = np.arange(len(seeds))
                    if maps is not None:
                        low, high, _ = maps.value
                        a, b = _slots(seeds)
                        at = np.flatnonzero(low[a])
                        at = at[high[b[at]]]
                    if around is None and len(at):
                        around = surroundings(words, filler)
                    for start in range(0, len(at), ROWS_AT_ONCE):
                        some = at[start:start + ROWS_AT_ONCE]
                        found.append((seeds[some], i, some, mask, min(OVERLAP_WORDS, len(words)), around[some]))
                        held += len(some)
                        if held >= ROWS_AT_ONCE:
                            yield rows(found)
                            found, held = [], 0
            if found:
                yield rows(found)

    return texts.filter("doc_id IS NOT NULL").mapInArrow(
        run, "seed long, id long, place long, mask string, needed long, around binary")


def _hits(text_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """(doc_id, item_id, shift) where enough words around a common seed are equal."""
    counts = item_seeds.groupBy("seed").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ITEMS).alias("blocks"))
    blocks = (item_seeds.join(counts, "seed")
              .groupBy("seed", F.pmod(F.xxhash64("id", "place"), "blocks").alias("block"))
              .agg(F.collect_list(F.struct("id", "place", "needed", F.col("around"))).alias("items")))

    def compare(batches):
        def matrix(column):
            return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 2 * AROUND + 1)

        for batch in slices(batches):
            items = batch["items"].flatten()
            rows = np.repeat(np.arange(batch.num_rows), batch["items"].value_lengths().to_numpy())
            ids, places, needed = (items.field(c).to_numpy() for c in ("id", "place", "needed"))
            kept = may_leak(matrix(batch["around"])[rows], matrix(items.field("around")), needed)
            found = np.stack([batch["id"].to_numpy()[rows], ids, batch["place"].to_numpy()[rows] - places])[:, kept]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, np.unique(found, axis=1))), ["doc_id", "item_id", "shift"])

    return (text_seeds.select("seed", "id", "place", "around").join(blocks.drop("block"), "seed")
            .mapInArrow(compare, "doc_id long, item_id long, shift long").distinct())


def overlap(text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Start in the text, length and equal words of the longest alike run at one shift.

    A run is alike if at least EQUAL_PERCENT of its words are equal.
    """
    start, stop = max(0, shift), min(len(text), shift + len(item))
    equal = text[start:stop] == item[start - shift:stop - shift]
    gain = np.concatenate([[0], np.cumsum(np.where(equal, 100 - EQUAL_PERCENT, -EQUAL_PERCENT))])
    # A run from i to j is alike if gain[i] <= gain[j]; the first such i lies where the least gain so far falls to it.
    begins = np.searchsorted(-np.minimum.accumulate(gain), -gain)
    end = int(np.argmax(np.arange(len(gain)) - begins))
    begin = int(begins[end])
    return start + begin, end - begin, int(equal[begin:end].sum())


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Leaks of benchmark items: doc_id, item_id, first_word, n_words, n_equal.

    A leak is a run of at least 13 words (or of a whole shorter item) in which at
    least four fifths of the words equal those of the item, in place; per document and
    item the run with the most equal words is returned.  Words are compared in
    lower case without punctuation.  Null and empty texts and rows without an id leak
    nothing; rows that repeat an id are found once; other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts, items = texts_of(docs), texts_of(benchmark, "item_id")
    item_seeds = _seed_rows(items, None).distinct().checkpoint()
    low, high = np.zeros(1 << SLOT_BITS, bool), np.zeros(1 << SLOT_BITS, bool)
    shift = 64 - SLOT_BITS
    low[[r[0] for r in item_seeds.select(F.expr(f"seed & {(1 << SLOT_BITS) - 1}")).distinct().collect()]] = True
    high[[r[0] for r in item_seeds.select(F.expr(f"shiftrightunsigned(seed, {shift})")).distinct().collect()]] = True
    # Texts are searched with the masks that some item needs.
    masks = [row.mask for row in item_seeds.select("mask").distinct().collect()]
    maps = spark.sparkContext.broadcast((low, high, masks))
    hits = _hits(_seed_rows(texts, maps), item_seeds).checkpoint()
    found = join_checked(texts, hits.select("doc_id").distinct(), ["doc_id"], "left_semi")
    pairs = (hits.join(found, "doc_id")
             .join(items.select(F.col("doc_id").alias("item_id"), F.col("text").alias("item")), "item_id"))

    def verify(batches):
        for batch in slices(batches):
            runs = []
            for text, item, at in zip(*(batch[c].to_pylist() for c in ("text", "item", "shift")), strict=True):
                item = words_of(item)
                first, n, equal = overlap(words_of(text), item, at)
                enough = n >= min(OVERLAP_WORDS, len(item))
                runs.append((first, n, equal, enough))
            first, n, equal, enough = zip(*runs, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["item_id"], *(pa.array(c, pa.int64()) for c in (first, n, equal))],
                ["doc_id", "item_id", "first_word", "n_words", "n_equal"]).filter(pa.array(enough))

    runs = pairs.mapInArrow(verify, "doc_id long, item_id long, first_word long, n_words long, n_equal long")
    best = F.max(F.struct("n_equal", -F.col("n_words"), -F.col("first_word"))).alias("r")
    return runs.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("r.col3")).alias("first_word"), (-F.col("r.col2")).alias("n_words"),
        F.col("r.n_equal").alias("n_equal"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item or a long run of one."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
