"""Table versions: readers take the newest committed one, and revisions stay within their load."""

from vaultmart.session import run_dir
from vaultmart.sources.store import TableStore


def test_revisions_sort_after_their_load_and_before_the_next(spark):
    store = TableStore(spark, run_dir(spark, "store-test"))
    store.write(spark.createDataFrame([(1,)], "v int"), "t", 3)
    for value in (2, 3, 4):
        store.rewrite(spark.createDataFrame([(value,)], "v int"), "t")
        assert store.read("t").first().v == value
    assert store.has_version("t", 3) and not store.has_version("t", 4)
    assert store.next_version("t") == 4
    assert store.read("t", before=4).first().v == 4
    assert store.read("t", before=3) is None
    store.write(spark.createDataFrame([(9,)], "v int"), "t", 4)
    assert store.read("t").first().v == 9


def test_parts_add_to_the_newest_whole_version(spark):
    store = TableStore(spark, run_dir(spark, "store-test"))
    values = lambda before=None: sorted(r.v for r in store.read("t", before).collect())
    for load_no in (1, 2):
        store.append(spark.createDataFrame([(load_no,)], "v int"), "t", load_no)
    assert values() == [1, 2] and values(before=2) == [1]
    store.rewrite(spark.createDataFrame([(7,)], "v int"), "t")
    assert values() == [7] and store.next_version("t") == 3
    store.append(spark.createDataFrame([(8,)], "v int"), "t", 3)
    assert values() == [7, 8]
