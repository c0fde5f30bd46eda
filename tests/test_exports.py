"""Outside readers find the current export of the wide table through a file with a fixed name."""

from vaultmart import queries
from vaultmart.session import run_dir


def test_the_pointer_names_the_newest_export(spark, small):
    root = run_dir(spark, "export-test")
    wide = queries.wide_sales(spark, small)
    named = set()
    for _ in range(2):
        counts = queries.export_wide_sales(spark, small, root)
        folder = spark.read.text(f"{root}/wide_sales/CURRENT").first()[0]
        export = spark.read.parquet(f"{root}/wide_sales/{folder}").select(*wide.columns)
        assert export.count() == sum(r.row_count for r in counts.collect())
        assert export.exceptAll(wide).isEmpty() and wide.exceptAll(export).isEmpty()
        named.add(folder)
    assert len(named) == 2
