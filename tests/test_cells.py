"""Cell-table reads and mutations against a plain dictionary model."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wayfarer.operators import cells as cell_ops
from wayfarer.operators.mutations import apply_queue, merge_cells
from wayfarer.plans import cell_jobs
from wayfarer.sources.tables import SCHEMAS

DECLARED = ("basic", "extra")
KEYS = ["r1", "r2", "r3"]


def model_apply(stored, mutations, max_versions=3):
    state = dict(stored)
    for m in sorted(mutations, key=lambda m: (m["batch_id"], m["seq"])):
        r, f, q, ts, v, op = m["row_key"], m["family"], m["qualifier"], m["ts"], m["value"], m["op"]
        if op == "put":
            if v is not None and q is not None and ts is not None and f in DECLARED:
                state[(r, f, q, ts)] = v
        elif op == "delete_row":
            state = {k: x for k, x in state.items() if k[0] != r}
        elif op == "delete_family" and f is not None:
            state = {k: x for k, x in state.items() if (k[0], k[1]) != (r, f)}
        elif op == "delete_column" and f is not None and q is not None:
            state = {k: x for k, x in state.items() if k[:3] != (r, f, q)}
        elif op == "delete_version" and f is not None and q is not None and ts is not None:
            state.pop((r, f, q, ts), None)
    by_cell = defaultdict(list)
    for k in state:
        by_cell[k[:3]].append(k[3])
    keep = {k[:3] + (t,) for k, ts in ((k, sorted(v, reverse=True)[:max_versions]) for k, v in by_cell.items())
            for t in ts}
    return {k: v for k, v in state.items() if k in keep}


cell_st = st.tuples(st.sampled_from(KEYS), st.sampled_from(DECLARED), st.sampled_from(["a", "b"]),
                    st.integers(1, 5), st.sampled_from(["x", "y", "é"]))
mutation_st = st.fixed_dictionaries({
    "batch_id": st.integers(1, 3),
    "op": st.sampled_from(["put", "put", "put", "delete_row", "delete_family", "delete_column", "delete_version"]),
    "row_key": st.sampled_from(KEYS),
    "family": st.sampled_from(["basic", "extra", "archive", None]),
    "qualifier": st.sampled_from(["a", "b", None]),
    "ts": st.one_of(st.integers(1, 6), st.none()),
    "value": st.sampled_from(["x", "y", "z", None]),
})


def cells_df(spark, stored):
    return spark.createDataFrame([(r, f, q, ts, v) for (r, f, q, ts), v in stored.items()], SCHEMAS["profile_cells"])


def mutations_df(spark, mutations):
    rows = [(i + 1, m["batch_id"], m["op"], m["row_key"], m["family"], m["qualifier"], m["ts"], m["value"])
            for i, m in enumerate(mutations)]
    return spark.createDataFrame(rows, SCHEMAS["cell_mutations"])


def as_dict(df):
    return {(r.row_key, r.family, r.qualifier, r.ts): r.value for r in df.collect()}


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(stored=st.lists(cell_st, max_size=10), mutations=st.lists(mutation_st, max_size=14))
def test_queue_matches_one_by_one(spark, stored, mutations):
    base = {(r, f, q, ts): v for r, f, q, ts, v in stored}
    for i, m in enumerate(mutations):
        m["seq"] = i + 1
    got, rejected = apply_queue(cells_df(spark, base), mutations_df(spark, mutations))
    assert as_dict(got) == model_apply(base, mutations)
    bad_puts = [m for m in mutations if m["op"] == "put" and (m["value"] is None or m["qualifier"] is None
                                                              or m["ts"] is None or m["family"] not in DECLARED)]
    assert rejected.where("op = 'put'").count() == len(bad_puts)


def test_applying_a_queue_twice_changes_nothing(spark):
    base = {("r1", "basic", "a", 1): "old", ("r1", "basic", "a", 2): "new"}
    muts = [{"batch_id": 1, "seq": 1, "op": "put", "row_key": "r1", "family": "basic", "qualifier": "a", "ts": 3,
             "value": "v3"},
            {"batch_id": 1, "seq": 2, "op": "delete_version", "row_key": "r1", "family": "basic", "qualifier": "a",
             "ts": 2, "value": None}]
    once, _ = apply_queue(cells_df(spark, base), mutations_df(spark, muts))
    twice, _ = apply_queue(once, mutations_df(spark, muts))
    assert as_dict(once) == as_dict(twice) == {("r1", "basic", "a", 1): "old", ("r1", "basic", "a", 3): "v3"}


def test_put_after_delete_is_visible_and_overwrite_replaces(spark):
    base = {("r1", "basic", "a", 1): "old"}
    muts = [{"batch_id": 1, "seq": 1, "op": "delete_row", "row_key": "r1", "family": None, "qualifier": None,
             "ts": None, "value": None},
            {"batch_id": 1, "seq": 2, "op": "put", "row_key": "r1", "family": "basic", "qualifier": "a", "ts": 1,
             "value": "fix"}]
    got, _ = apply_queue(cells_df(spark, base), mutations_df(spark, muts))
    assert as_dict(got) == {("r1", "basic", "a", 1): "fix"}


GOLDEN = {("r1", "a", "x", 1): "old", ("r1", "a", "x", 2): "new", ("r1", "b", "y", 1): "p", ("r2", "a", "z", 1): "q"}


def test_golden_reads(spark):
    cells = cells_df(spark, GOLDEN)
    cols = {r.row_key: (r.a, r.b) for r in cell_ops.read_columns(cells, {"a": ["x"], "b": ["w"]}).collect()}
    assert cols == {"r1": ({"x": "new"}, {})}
    fams = {r.row_key: r.cells for r in cell_ops.read_families(cells, ["a", "b"]).collect()}
    assert fams == {"r1": {"a": {"x": "new"}, "b": {"y": "p"}}, "r2": {"a": {"z": "q"}}}
    asof = cell_ops.scan_versions(cells.where("row_key = 'r1' and family = 'a'"), 0, 2).collect()
    assert [(r.qualifier, r.value) for r in asof] == [("x", "old")]
    assert {r.row_key for r in cell_ops.scan_range(cells, "r1", "r2").collect()} == {"r1"}
    raw = cell_ops.read_raw(cells).where("row_key = 'r1'").collect()[0]
    assert [(c.family, c.qualifier, c.ts) for c in raw.cells] == [("a", "x", 2), ("a", "x", 1), ("b", "y", 1)]


def test_golden_writes(spark):
    cells = cells_df(spark, GOLDEN)
    fixed = merge_cells(cells, spark.createDataFrame([("r1", "a", "x", 2, "fix")], SCHEMAS["profile_cells"]),
                        None, 3)
    assert as_dict(fixed)[("r1", "a", "x", 2)] == "fix" and fixed.count() == 4
    more = merge_cells(cells, spark.createDataFrame([("r1", "a", "x", 3, "v3"), ("r1", "a", "x", 4, "v4")],
                                                    SCHEMAS["profile_cells"]), None, 3)
    assert sorted(k[3] for k in as_dict(more) if k[:3] == ("r1", "a", "x")) == [2, 3, 4]
    rows = spark.createDataFrame([("r9", ["v"])], "row_key string, values array<string>")
    headers = as_dict(cell_jobs.put_fixed(cells, rows, "a", ["h1", "h2"], 7))
    assert ("r9", "a", "h1", 7) in headers and ("r9", "a", "h2", 7) not in headers


def test_read_columns_and_latest_match_model(spark):
    stored = {("k1", "basic", "dep", 1): "SHA", ("k1", "basic", "dep", 3): "PEK", ("k1", "extra", "segment", 2): "s",
              ("k2", "extra", "segment", 1): "t", ("k3", "basic", "cabin", 1): "Y"}
    cells = cells_df(spark, stored)
    got = {r.row_key: (r.basic, r.extra) for r in cell_ops.read_columns(
        cells, {"basic": ["dep", "arr"], "extra": ["segment"]}).collect()}
    assert got == {"k1": ({"dep": "PEK"}, {"segment": "s"}), "k2": ({}, {"segment": "t"})}
    ts = {r.row_key: r.basic for r in cell_ops.read_columns(cells, {"basic": ["dep"]}, with_ts=True).collect()}
    assert ts["k1"]["dep"].ts == 3
    latest = as_dict(cell_ops.latest_cells(cells).select(*cell_ops.CELL_COLUMNS))
    assert latest[("k1", "basic", "dep", 3)] == "PEK" and len(latest) == 4
    assert as_dict(cell_ops.latest_cells(cell_ops.latest_cells(cells).select(*cell_ops.CELL_COLUMNS))
                   .select(*cell_ops.CELL_COLUMNS)) == latest


def test_positional_values_with_their_own_versions(spark):
    from wayfarer.operators.mutations import fixed_to_cells

    rows = spark.createDataFrame(
        [("r1", [("v1", 5), (None, 6), ("v3", 7)])],
        "row_key string, values array<struct<value:string,ts:bigint>>")
    got = {(r.qualifier, r.ts, r.value) for r in fixed_to_cells(rows, "basic", ["h1", "h2"], None).collect()}
    assert got == {("h1", 5, "v1")}


def test_bulk_write_drops_undeclared_families(spark, tmp_path):
    from wayfarer.operators.mutations import nested_to_cells

    cells = cells_df(spark, {("r1", "basic", "a", 1): "old"})
    rows = spark.createDataFrame([("r1", {"basic": {"a": "new"}, "archive": {"z": "x"}})],
                                 "row_key string, families map<string,map<string,string>>")
    writes, rejected = nested_to_cells(rows, version=2)
    out = cell_jobs.bulk_write(spark, cells, writes, str(tmp_path / "bulk"), ["r0"])
    assert as_dict(out) == {("r1", "basic", "a", 1): "old", ("r1", "basic", "a", 2): "new"}
    assert [r.family for r in rejected.collect()] == ["archive"]


def test_scan_filtered_keeps_whole_rows_by_newest_rate(spark):
    from pyspark.sql import functions as F

    from wayfarer.functions.packing import NUMBER_PATTERN

    # Cells made up for this test, including a rate that is not a number.
    stored = {("k1", "basic", "rate", 1): "2.5", ("k1", "basic", "rate", 2): "0.5", ("k1", "basic", "dep", 1): "SHA",
              ("k2", "basic", "rate", 1): "1.2E0", ("k2", "basic", "dep", 1): "PEK",
              ("k3", "basic", "rate", 1): "abc", ("k4", "extra", "rate", 1): "9"}
    rate = F.when(F.col("value").rlike(NUMBER_PATTERN), F.col("value").try_cast("double"))
    predicate = (F.col("qualifier") == "rate") & (rate > 1.0)
    got = {r.row_key: r.basic for r in cell_ops.scan_filtered(cells_df(spark, stored), predicate, "basic").collect()}
    assert got == {"k2": {"rate": "1.2E0", "dep": "PEK"}}


def test_queue_job_resumes_after_last_applied_batch(spark, tmp_path):
    from wayfarer.plans.cell_jobs import apply_mutation_queue, last_applied

    base = {("r1", "basic", "a", 1): "old", ("r2", "basic", "a", 1): "keep"}
    muts = [{"batch_id": 1, "op": "put", "row_key": "r1", "family": "basic", "qualifier": "a", "ts": 2, "value": "v2"},
            {"batch_id": 2, "op": "delete_column", "row_key": "r1", "family": "basic", "qualifier": "a", "ts": None,
             "value": None},
            {"batch_id": 2, "op": "put", "row_key": "r1", "family": "archive", "qualifier": "a", "ts": 3,
             "value": "bad"},
            {"batch_id": 3, "op": "put", "row_key": "r1", "family": "basic", "qualifier": "a", "ts": 1, "value": "v1"}]
    for i, m in enumerate(muts):
        m["seq"] = i + 1
    cells, queue = cells_df(spark, base), mutations_df(spark, muts)
    state = str(tmp_path / "state")
    first = apply_mutation_queue(spark, cells, queue, state, through_batch=1)
    assert as_dict(first)[("r1", "basic", "a", 2)] == "v2"
    assert last_applied(spark, state)[0] == 1
    resumed = apply_mutation_queue(spark, cells, queue, state)
    assert as_dict(resumed) == model_apply(base, muts)
    assert last_applied(spark, state)[0] == 3
    again = apply_mutation_queue(spark, cells, queue, state)
    assert as_dict(again) == as_dict(resumed)
    rejected = spark.read.parquet(f"{state}/rejected").collect()
    assert [(r.seq, r.reason) for r in rejected] == [(3, "undeclared family")]


def test_newest_versions_inside_a_range_and_named_columns(spark):
    from wayfarer.operators.mutations import columns_to_cells

    cells = cells_df(spark, {("r1", "a", "x", t): f"v{t}" for t in range(1, 6)})
    got = sorted(r.ts for r in cell_ops.scan_versions(cells, 2, 5, max_versions=2).collect())
    assert got == [3, 4]
    rows = spark.createDataFrame([("u1", "SHA", None, 1.5)], "userid string, dep string, arr string, rate double")
    written = {(r.qualifier, r.value) for r in columns_to_cells(rows, "basic", ["dep", "arr", "rate"], 9,
                                                                key_col="userid").collect()}
    assert written == {("dep", "SHA"), ("rate", "1.5")}


def test_deleting_columns_of_two_families(spark):
    from wayfarer.operators.mutations import delete_columns

    cells = cells_df(spark, {("r1", "a", "x", 1): "1", ("r1", "a", "x", 2): "2", ("r1", "b", "x", 1): "3", ("r1", "b", "y", 1): "4",
                             ("r2", "a", "x", 1): "5"})
    left = as_dict(delete_columns(cells, spark.createDataFrame([("r1",)], "row_key string"), {"a": ["x"], "b": ["y"]}))
    assert left == {("r1", "b", "x", 1): "3", ("r2", "a", "x", 1): "5"}


def test_bulk_write_of_maps_and_lists_with_their_own_versions(spark, tmp_path):
    from wayfarer.operators.mutations import fixed_to_cells, map_to_cells

    cells = cells_df(spark, {("r1", "basic", "a", 1): "old"})
    maps = spark.createDataFrame([("r2", {"a": ("m", 4)})], "row_key string, cells map<string,struct<value:string,ts:bigint>>")
    lists = spark.createDataFrame([("r1", [("l", 5)])], "row_key string, values array<struct<value:string,ts:bigint>>")
    loaded = cell_jobs.bulk_write(spark, cells, map_to_cells(maps, "basic"), str(tmp_path / "maps"), ["r2"])
    loaded = cell_jobs.bulk_write(spark, loaded, fixed_to_cells(lists, "basic", ["a"], None), str(tmp_path / "lists"), ["r2"])
    assert as_dict(loaded) == {("r1", "basic", "a", 1): "old", ("r1", "basic", "a", 5): "l", ("r2", "basic", "a", 4): "m"}


def test_a_small_batch_rewrites_one_range_and_rejects_once(spark, tmp_path):
    from wayfarer.operators.ranged_tables import current_version
    from wayfarer.plans.cell_jobs import apply_mutation_queue, rejected_mutations

    base = {(f"r{i:03d}", "basic", "a", t): f"v{t}" for i in range(200) for t in (1, 2)}
    muts = [{"batch_id": b, "op": "put", "row_key": "r100", "family": f, "qualifier": "a", "ts": b + 2, "value": "new", "seq": 2 * b - 1 + (f == "archive")}
            for b in (1, 2) for f in ("basic", "archive")]
    cells, queue, state = cells_df(spark, base), mutations_df(spark, muts), str(tmp_path / "state")
    apply_mutation_queue(spark, cells, queue, state, through_batch=1)
    before = current_version(spark, f"{state}/cells").folders
    # What a run leaves that stopped before its table was complete.
    spark.read.parquet(f"{state}/rejected").withColumn("batch_id", F.lit(2)).withColumn("seq", F.lit(4).cast("long")).write.mode("append").parquet(f"{state}/rejected")
    after = apply_mutation_queue(spark, cells, queue, state)
    assert sum(a != b for a, b in zip(before, current_version(spark, f"{state}/cells").folders)) == 1
    assert as_dict(after) == model_apply(base, muts)
    assert sorted((r.batch_id, r.seq) for r in rejected_mutations(spark, state).collect()) == [(1, 2), (2, 4)]


def test_rows_without_requested_cells_can_be_kept(spark):
    cells = cells_df(spark, {("r1", "basic", "a", 1): "old", ("r1", "basic", "a", 2): "new", ("r2", "extra", "b", 1): "x", ("r3", "basic", "c", 1): "y"})
    wanted = {"basic": ["a", "a", "none"], "extra": []}
    assert [tuple(r) for r in cell_ops.read_columns(cells, wanted).collect()] == [("r1", {"a": "new"}, {})]
    kept = {r.row_key: (r.basic, r.extra) for r in cell_ops.read_columns(cells, wanted, with_ts=True, keep_empty_rows=True).collect()}
    assert kept == {"r1": ({"a": ("new", 2)}, {}), "r2": ({}, {}), "r3": ({}, {})}
