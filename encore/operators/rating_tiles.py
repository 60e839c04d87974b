"""Comparing users and scoring tracks in blocks, so that no row is made for two ratings that meet.

Popular tracks give every pair of their listeners something to add up, and neighbours repeat each other's ratings.  As
rows of a join these sums are far larger than the ratings.  Here ratings are packed into one row per user, and users (or tracks) are
dealt to blocks by a hash.  Each pair of blocks is one group, which adds up its part in NumPy and returns results only.  What is moved
is the ratings, once for each block they meet.

Blocks hold about ``block_ratings`` ratings, so a group does not grow with the data.  One user's ratings, at most one per track, stay together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from encore.session import share_package

BLOCK_RATINGS = 1 << 20
# Fewer ratings are still shared out among this many blocks, if each gets some work.
SPREAD_BLOCKS, SPREAD_RATINGS = 6, 1 << 15
# A tile is the part of a group that is in memory at once: cells of two users, or of a user and a track.
TILE_CELLS = 1 << 20
# Tracks that more than one in so many users rated are multiplied as a matrix, others are looked up by listener.
DENSE_SHARE = 12
MOST_PARTITIONS = 256


def block_count(n: int, block_ratings: int | None = None) -> int:
    """Into how many blocks ``n`` ratings are cut."""
    if block_ratings:
        return max(1, math.ceil(n / block_ratings))
    return max(1, math.ceil(n / BLOCK_RATINGS), min(SPREAD_BLOCKS, n // SPREAD_RATINGS))


def pack(rows: DataFrame, item: str, amount: str | Column, *more: str) -> DataFrame:
    """One row per user (and ``more``) with lists of items and amounts, in the order of the rows' ``rank`` if they have one."""
    amount = (F.col(amount) if isinstance(amount, str) else amount).cast("double").alias("amount")
    order = [F.col("rank")] if "rank" in rows.columns else []
    entries = F.collect_list(F.struct(*order, F.col(item).cast("long").alias("item"), amount))
    return (rows.where(F.col("user_id").isNotNull() & F.col(item).isNotNull()).groupBy("user_id", *more)
            .agg((F.sort_array(entries) if order else entries).alias("_e"))
            .select("user_id", *more, F.col("_e.item").alias("items"), F.col("_e.amount").alias("amounts")))


def dealt(key: str, n: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")


def every(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def side(packed: DataFrame, number: int) -> DataFrame:
    """``packed`` rows with their block numbers as members of one side of a group."""
    signature = F.col("signature") if "signature" in packed.columns else F.lit(None).cast("long")
    return packed.select("row", "column", F.lit(number).alias("side"), "user_id", "items", "amounts", signature.alias("signature"))


@dataclass
class Packed:
    """Packed rows of one side, users in ascending order; ``starts`` says where each user's items begin."""
    users: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    amounts: np.ndarray
    signatures: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, number: int) -> Packed:
        own = table.filter(pc.equal(table["side"], number)).sort_by("user_id").combine_chunks()
        lists = {name: pa.concat_arrays(own[name].chunks) if own.num_rows else pa.array([], own.schema.field(name).type) for name in ("items", "amounts")}
        return cls(own["user_id"].to_numpy(), np.insert(np.cumsum(lists["items"].value_lengths().to_numpy(zero_copy_only=False)), 0, 0).astype(np.int64),
                   lists["items"].flatten().to_numpy(), lists["amounts"].flatten().to_numpy(), own["signature"].to_numpy())

    def owners(self) -> np.ndarray:
        """The place of each item's user."""
        return np.repeat(np.arange(len(self.users)), np.diff(self.starts))


def read_group(batches: Iterator[pa.RecordBatch], sides: int) -> list[Packed]:
    table = pa.Table.from_batches(list(batches))
    return [Packed.of(table, number) for number in range(sides)]


def places(names: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted id stands in the ascending ``names``, or -1."""
    if not len(names):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(names, wanted), len(names) - 1)
    return np.where(names[at] == wanted, at, -1)


def expand(begin: np.ndarray, length: np.ndarray, most: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of ``length`` places from ``begin``, written out: (which run, place), about ``most`` at a time."""
    ends = np.cumsum(length)
    cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] + most, most), "right")) if len(ends) else []
    for low, high in zip([0, *cuts], [*cuts, len(ends)]):
        if high > low and length[low:high].any():
            run, place = write_out(begin[low:high], length[low:high])
            yield run + low, place


def write_out(begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ``length`` places from ``begin`` at once: (which run, place)."""
    run = np.repeat(np.arange(len(length)), length)
    return run, np.arange(len(run)) + (begin - np.cumsum(length) + length)[run]


def shares(reached: np.ndarray, most: int = TILE_CELLS) -> Iterator[tuple[int, int]]:
    """Cuts users into (first, end) with at most ``most`` items, or one user; ``reached`` counts the items before each user, and all."""
    first = 0
    while first < len(reached) - 1:
        end = max(first + 1, int(np.searchsorted(reached, reached[first] + most, "right")) - 1)
        yield first, end
        first = end


def add_up(cells: np.ndarray, span: int, *amounts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct ``cells`` (below ``span``) in ascending order, how often each comes, and the sums of its ``amounts``."""
    if span <= 4 * len(cells):
        count = np.bincount(cells, minlength=span)
        found = np.flatnonzero(count)
        return found, count[found], *(np.bincount(cells, amount, span)[found] for amount in amounts)
    found, place = np.unique(cells, return_inverse=True)
    return found, np.bincount(place), *(np.bincount(place, amount) for amount in amounts)


def agree(left: np.ndarray, right: np.ndarray, band_bits: int, bits: int = 64) -> np.ndarray:
    """Whether two signatures are equal in all bits of some band."""
    differ = left.view(np.uint64)[:, None] ^ right.view(np.uint64)
    found = np.zeros(differ.shape, bool)
    for shift in range(0, bits - band_bits + 1, band_bits):
        found |= differ & np.uint64(((1 << band_bits) - 1) << shift) == 0
    return found


def cosine_tiles(left: Packed, right: Packed, band_bits: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first, cosine, n_common): a tile of some left users from place ``first`` on by all right users.

    Cosines are over the tracks that both rated.  With ``band_bits``, pairs whose signatures agree on no band have nothing in common.
    """
    names, track = np.unique(right.items, return_inverse=True)
    n, user, listeners = len(right.users), right.owners(), np.bincount(track, minlength=len(names))
    popular = listeners * DENSE_SHARE > n
    dense = np.zeros((3, np.count_nonzero(popular), n))
    row, inside = np.cumsum(popular) - 1, popular[track]
    for power in range(3):
        dense[power, row[track[inside]], user[inside]] = right.amounts[inside] ** power
    rare = np.flatnonzero(~inside)
    rare = rare[np.argsort(track[rare], kind="stable")]
    user, amount = user[rare], right.amounts[rare]
    length = np.where(popular, 0, listeners)
    begin = np.cumsum(length) - length

    owner, at = left.owners(), places(names, left.items)
    step = max(1, TILE_CELLS // max(n, dense.shape[1], 1))
    for first in range(0, len(left.users) if n else 0, step):
        size = min(step, len(left.users) - first)
        near = None if band_bits is None else agree(left.signatures[first:first + size], right.signatures, band_bits)
        part = np.arange(left.starts[first], left.starts[first + size])
        part = part[at[part] >= 0]
        mine, tracks, rating = owner[part] - first, at[part], left.amounts[part]
        hit = popular[tracks]
        own = np.zeros((3, size, dense.shape[1]))
        for power in range(3):
            own[power, mine[hit], row[tracks[hit]]] = rating[hit] ** power
        # Sums over shared tracks of both ratings' product, of each one's square, and of 1.
        powers = ((1, 1), (2, 0), (0, 2), (0, 0))
        if near is None or (columns := np.flatnonzero(near.any(axis=0))).size == n:
            sums = [own[a] @ dense[b] for a, b in powers]
        else:
            sums = [np.zeros((size, n)) for _ in powers]
            for total, (a, b) in zip(sums, powers):
                total[:, columns] = own[a] @ dense[b][:, columns]
        for run, place in expand(begin[tracks], length[tracks]):
            cell = mine[run] * n + user[place]
            if near is not None:
                kept = near.ravel()[cell]
                cell, run, place = cell[kept], run[kept], place[kept]
            a, b = rating[run], amount[place]
            for total, product in zip(sums, (a * b, a * a, b * b, None)):
                total += np.bincount(cell, product, size * n).reshape(size, n)
        dot, norm_a, norm_b, common = sums
        if near is not None:
            common *= near
        length_both = np.sqrt(norm_a) * np.sqrt(norm_b)
        yield first, np.divide(dot, length_both, out=np.zeros_like(dot), where=length_both != 0), common.astype(np.int64)


def best_places(scores: np.ndarray, valid: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` best valid scores in each row, by the score rounded to 9 places and then the first column."""
    if k >= scores.shape[1]:
        return np.nonzero(valid)
    rounded = np.where(valid, np.floor(scores * 1e9 + 0.5), -np.inf)
    least = np.partition(rounded, -k, axis=1)[:, -k, None]
    better, equal = rounded > least, (rounded == least) & valid
    return np.nonzero(better | equal & (np.cumsum(equal, axis=1) <= k - better.sum(axis=1, keepdims=True)))


def in_groups(packed: DataFrame, n: int) -> GroupedData:
    """``packed`` rows of all sides by pair of blocks, of which there are ``n``."""
    return packed.repartition(min(max(n, 2), MOST_PARTITIONS), "row", "column").groupBy("row", "column")


def compare_users(train: DataFrame, users: DataFrame | None = None, min_common: int = 1, k: int | None = None,
                  block_ratings: int | None = None, signatures: DataFrame | None = None, band_bits: int | None = None) -> DataFrame:
    """(user_id, other_id, cosine, n_common) of users who share at least ``min_common`` tracks of ``train``.

    Each of ``users`` is compared with everyone else.  Without ``users`` all are compared, and each pair comes once, the smaller
    id first.  With ``k``, at least each user's ``k`` nearest come, in both directions.  With ``signatures`` (user_id, signature), only
    users who agree in one band of ``band_bits`` bits are compared.
    """
    share_package(train.sparkSession)
    min_common = max(min_common, 1)
    once = users is None and k is None
    mine = train if users is None else train.join(users.select("user_id").distinct(), "user_id", "left_semi")
    n_columns = block_count(train.count(), block_ratings)
    n_rows = n_columns if users is None else block_count(mine.count(), block_ratings)

    def packed(ratings: DataFrame) -> DataFrame:
        found = pack(ratings, "track_id", "rating").where(F.size("items") >= min_common)
        return found if signatures is None else found.join(signatures, "user_id")

    both = (side(packed(mine).withColumn("row", dealt("user_id", n_rows)).withColumn("column", every(n_columns)), 0)
            .unionByName(side(packed(train).withColumn("column", dealt("user_id", n_columns)).withColumn("row", every(n_rows)), 1)))
    if once:
        both = both.where("row <= column")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = read_group(batches, 2)
        within = once and np.array_equal(one.users, two.users)
        for first, cosine, common in cosine_tiles(one, two, band_bits):
            mine = one.users[first:first + len(cosine)]
            valid = (common >= min_common) & (mine[:, None] < two.users if within else mine[:, None] != two.users)
            row, column = np.nonzero(valid) if k is None else best_places(cosine, valid, k)
            a, b = mine[row], two.users[column]
            if once:
                a, b = np.minimum(a, b), np.maximum(a, b)
            yield pa.RecordBatch.from_pydict({"user_id": a, "other_id": b, "cosine": cosine[row, column], "n_common": common[row, column]})

    return in_groups(both, n_rows * n_columns).applyInArrow(compare, "user_id long, other_id long, cosine double, n_common long")


def _lists_and_ratings(neighbors: DataFrame, train: DataFrame, value: str | Column, block_ratings: int | None,
                       wanted: DataFrame | None = None) -> GroupedData:
    """Groups of a block of users by a block of tracks: neighbour lists (0), all ratings of these tracks (1), wanted tracks (2)."""
    share_package(train.sparkSession)
    n = block_count(train.count(), block_ratings)
    lists = pack(neighbors, "neighbor_id", "cosine").withColumn("row", dealt("user_id", n)).withColumn("column", every(n))
    by_track = lambda rows, amount: pack(rows.withColumn("column", dealt("track_id", n)), "track_id", amount, "column")
    rated = by_track(train, value).withColumn("row", every(n))
    groups = side(lists, 0).unionByName(side(rated, 1))
    if wanted is not None:
        groups = groups.unionByName(side(by_track(wanted, F.lit(0)).withColumn("row", dealt("user_id", n)), 2))
    return in_groups(groups, n * n)


def score_tracks(neighbors: DataFrame, train: DataFrame, n: int | None = None, unseen_only: bool = False,
                 block_ratings: int | None = None) -> DataFrame:
    """(user_id, track_id, score, n_contrib): mean rating of each track by the user's neighbours, weighted by cosine.

    With ``n``, at least each user's ``n`` best tracks come.  ``unseen_only`` leaves out what the user rated in ``train``.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, rated = read_group(batches, 2)
        names, track = np.unique(rated.items, return_inverse=True)
        near, own = places(rated.users, lists.items), places(rated.users, lists.users)
        # Place -1, of users without ratings here, finds the empty run at the end.
        begin, length = rated.starts, np.append(np.diff(rated.starts), 0)
        owner, width = lists.owners(), len(names)
        for first, end in shares(np.insert(np.cumsum(length[near]), 0, 0)[lists.starts] if width else np.zeros(1)):
            part = slice(lists.starts[first], lists.starts[end])
            run, place = write_out(begin[near[part]], length[near[part]])
            cosine = lists.amounts[part][run]
            cells, count, weight, weighted = add_up((owner[part][run] - first) * width + track[place], (end - first) * width,
                                                    cosine, cosine * rated.amounts[place])
            valid = weight != 0
            if unseen_only:
                run, place = write_out(begin[own[first:end]], length[own[first:end]])
                seen = places(cells, run * width + track[place])
                valid[seen[seen >= 0]] = False
            scores = np.divide(weighted, weight, out=np.zeros_like(weight), where=valid)
            if n is None:
                kept = np.flatnonzero(valid)
            else:
                cuts = np.searchsorted(cells, np.arange(end - first + 1) * width)
                kept = np.concatenate([low + best_places(scores[None, low:high], valid[None, low:high], n)[1] for low, high in pairwise(cuts)])
            user, column = np.divmod(cells[kept], width)
            yield pa.RecordBatch.from_pydict({"user_id": lists.users[first + user], "track_id": names[column], "score": scores[kept],
                                              "n_contrib": count[kept]})

    return _lists_and_ratings(neighbors, train, "rating", block_ratings).applyInArrow(
        score, "user_id long, track_id long, score double, n_contrib long")


def deviation_sums(pairs: DataFrame, neighbors: DataFrame, deviations: DataFrame, ks: list[int],
                   block_ratings: int | None = None) -> DataFrame:
    """(user_id, track_id, weighted, weight): sums over the first k neighbours who rated the track, one for each of ``ks``.

    ``weighted`` adds up cosine times the neighbour's ``deviation``, ``weight`` the cosines' sizes.  Pairs that no neighbour rated are left out.
    """
    sizes = np.unique(ks)
    wanted_size = np.searchsorted(sizes, ks)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, rated, wanted = read_group(batches, 3)
        names, track = np.unique(rated.items, return_inverse=True)
        near, length, width = places(rated.users, lists.items), np.diff(rated.starts), len(names)
        owner, asked, asker = lists.owners(), places(names, wanted.items), places(lists.users, wanted.users)[wanted.owners()]
        # The smallest size that a neighbour at this place of the list belongs to.
        level = np.searchsorted(sizes, np.arange(len(owner)) - lists.starts[owner] + 1)
        near[level == len(sizes)] = -1
        step = max(1, TILE_CELLS // max(width, 1))
        for first in range(0, len(lists.users) if width else 0, step):
            size = min(step, len(lists.users) - first)
            here = np.flatnonzero((asked >= 0) & (asker >= first) & (asker < first + size))
            slot = np.full(size * width, -1)
            slot[(asker[here] - first) * width + asked[here]] = np.arange(len(here))
            part = np.arange(lists.starts[first], lists.starts[first + size])
            part = part[near[part] >= 0]
            sums = np.zeros((3, len(here) * len(sizes)))
            for run, place in expand(rated.starts[near[part]], length[near[part]]):
                found = slot[(owner[part[run]] - first) * width + track[place]]
                met = found >= 0
                entry, cosine = part[run[met]], lists.amounts[part[run[met]]]
                cell = found[met] * len(sizes) + level[entry]
                for total, product in zip(sums, (cosine * rated.amounts[place[met]], np.abs(cosine), None)):
                    total += np.bincount(cell, product, sums.shape[1])
            weighted, weight, count = np.cumsum(sums.reshape(3, len(here), len(sizes)), axis=2)
            kept = count[:, -1] > 0
            as_lists = lambda values: pa.array(list(values[kept][:, wanted_size]), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_pydict({"user_id": lists.users[asker[here[kept]]], "track_id": wanted.items[here[kept]],
                                              "weighted": as_lists(weighted), "weight": as_lists(weight)})

    return _lists_and_ratings(neighbors, deviations, "deviation", block_ratings, pairs).applyInArrow(
        add, "user_id long, track_id long, weighted array<double>, weight array<double>")
