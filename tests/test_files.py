"""Reading files of each supported format from paths (small made-up files)."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest

from tabscope.sources.files import flatten_structs, format_from_path, read_any


def test_format_from_path():
    assert format_from_path("/x/a.CSV") == "csv"
    assert format_from_path("/x/a.csv.gz") == "csv.gz"
    assert format_from_path("/x/noext") is None


def test_read_formats(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,x\n2,y\n")
    (tmp_path / "a.tsv").write_text("id\tname\n1\tx\n")
    (tmp_path / "a.txt").write_text("id;name;v\n1;x;2\n3;y;4\n")
    (tmp_path / "a.dat").write_text("id  v\n1   2.5\n2 3\n")
    (tmp_path / "a.json").write_text(json.dumps([{"id": 1, "p": {"q": 2, "r": {"s": 3}}, "tags": [1, 2]}]))
    (tmp_path / "a.jsonl").write_text('{"id": 1}\n{"id": 2}\n')
    pd.DataFrame({"id": [1, 2, 3]}).to_parquet(tmp_path / "a.parquet")
    np.save(tmp_path / "a.npy", np.arange(6.0).reshape(3, 2))
    assert read_any(spark, str(tmp_path / "a.csv")).count() == 2
    assert read_any(spark, str(tmp_path / "a.tsv")).columns == ["id", "name"]
    assert read_any(spark, str(tmp_path / "a.txt")).columns == ["id", "name", "v"]
    dat = read_any(spark, str(tmp_path / "a.dat"))
    assert dat.columns == ["id", "v"] and dat.count() == 2
    js = read_any(spark, str(tmp_path / "a.json"))
    assert sorted(js.columns) == ["id", "p.q", "p.r.s", "tags"]
    assert read_any(spark, str(tmp_path / "a.jsonl")).count() == 2
    assert read_any(spark, str(tmp_path / "a.parquet")).count() == 3
    npy = read_any(spark, str(tmp_path / "a.npy"))
    assert npy.count() == 3 and len(npy.columns) == 2
    with pytest.raises(ValueError):
        read_any(spark, str(tmp_path / "a.pkl"))
    with pytest.raises(ValueError):
        read_any(spark, str(tmp_path / "a.xlsx"))


def test_flatten_structs(spark):
    df = spark.createDataFrame([(1, (2, (3,)), [4])], "a int, b struct<c:int, d:struct<e:int>>, f array<int>")
    out = flatten_structs(df)
    assert out.columns == ["a", "b.c", "b.d.e", "f"]
    assert out.first()["f"] == "[4]"


def test_text_files_get_separator_and_types(spark, tmp_path):
    # Made-up files: a separator that only the whole text shows, and white-space columns with a short row.
    (tmp_path / "a.txt").write_text("a;b,c\n" + "1;2\n" * 60 + "1,5;2\n" * 10)
    (tmp_path / "b.dat").write_text("n price name\n1   2.5 x\n20 nan 7\n3 4\n")
    assert read_any(spark, str(tmp_path / "a.txt")).columns == ["a", "b,c"]
    table = read_any(spark, str(tmp_path / "b.dat"))
    assert table.dtypes == [("n", "bigint"), ("price", "double"), ("name", "string")]
    assert sorted(map(tuple, table.collect())) == [(1, 2.5, "x"), (3, 4.0, None), (20, None, "7")]
