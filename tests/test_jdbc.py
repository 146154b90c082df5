"""Slice predicates of the parallel JDBC reader cover every row exactly once."""

from shipwx.sources.jdbc import slice_predicates


def test_slices_cover_each_row_once(spark):
    ports = [None, -5, 0, 1, 999, 1000, 1001, 32767, 65535, 70000, None]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(ports)], "id int, address_port int")
    for slices in (1, 3, 8):
        preds = slice_predicates("address_port", 0, 65535, slices)
        assert len(preds) == slices + 1
        seen = []
        for p in preds:
            seen += [r["id"] for r in df.where(p).collect()]
        assert sorted(seen) == list(range(len(ports)))
