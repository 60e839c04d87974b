import random

from encore.operators.key_ranges import add_keys, create_store, key_ids, stored_ranges


def test_ids_equal_a_full_numbering_and_few_ranges_are_rewritten(spark, tmp_path):
    rng = random.Random(2)
    store = str(tmp_path / "store")
    create_store(spark, store)
    assert key_ids(spark, store).count() == 0
    table = lambda keys: spark.createDataFrame([(k,) for k in keys], "user string")
    known = {f"u{rng.randrange(10 ** 6)}é" for _ in range(400)} | {"", "\U0001f600", "￿"}
    assert add_keys(spark, store, table([*known, None, *list(known)[:50]]), range_keys=50) == 9
    days = [["u5", "u50", "u5"], ["a", "zz", None], list(known)[:20], [f"u7{i}" for i in range(120)]]
    for day in days:
        before = stored_ranges(spark, store).count()
        fresh = set(day) - known - {None}
        known |= fresh
        written = add_keys(spark, store, table(day), range_keys=50)
        assert written <= (2 * len(fresh) if len(fresh) < 3 else 8) < before
        # Python compares strings by code point, as UTF-8 bytes do.
        assert {r.key: r.id for r in key_ids(spark, store).collect()} == {k: i for i, k in enumerate(sorted(known))}
    assert max(r.n_keys for r in stored_ranges(spark, store).collect()) <= 50
