"""Raw text logs attributed by hour; a rerun hour leaves the others' files alone."""

from pathlib import Path

from adtrail import layout as L
from adtrail.plans.hourly import read_hours, run_hours


def search(sid, slot, mark):
    """A made-up search that shows one ad."""
    ad = '{"adtype":"5","aduserid":"u","subid":"s","infoid":"i1","bid":"9","price":"3","q":"q","pos":"1","slot":"%s"}' % slot
    return L.SEP.join([mark, *["x"] * 4, sid, "1762160400000", *["x"] * 18, f"[{ad}]"])


def click(sid, slot, first):
    """A made-up click on it."""
    fields = ["x"] * 24
    fields[10], fields[12], fields[16], fields[20], fields[21] = first, sid, "i1", "1", slot
    return L.SEP.join(fields)


def put(root, path, *lines, end="\n"):
    file = Path(root) / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("".join(x + end for x in lines), newline="")


def files(root):
    return {str(p.relative_to(root)): (p.stat().st_mtime_ns, p.read_text()) for p in Path(root).rglob("part-*")}


def test_hours_are_attributed_apart_and_rerun_alone(spark, tmp_path):
    logs, out = str(tmp_path / "logs"), str(tmp_path / "out")
    put(logs, "search/dt=20251103/hr=08/000.log", search("s1", "a", "m2"), search("s1", "a", "m1"), "junk", end="\r\n")
    put(logs, "click/dt=20251103/hr=08/001.log", click("s1", "a", "c1"), click("s1", "a", "c2"), end="\r")
    put(logs, "search/dt=20251103/hr=09/000.log", search("s2", "a", "m1"), "")
    put(logs, "click/dt=20251103/hr=09/000.log", click("s1", "a", "late"))
    put(logs, "click/old/000.log", search("s3", "a", "m1"))
    rows = {r.hr: r for r in run_hours(spark, logs, out).collect()}
    assert [(h, r.dt, r.sid, r.click_a_1, r.click_a_2, r.detail[:2]) for h, r in sorted(rows.items())] == [
        ("08", "20251103", "s1", "c2", "x", "m1"), ("09", "20251103", "s2", None, None, "m1")]
    before = files(out)
    assert sorted(text for _, text in before.values()) == sorted(r.detail + "\n" for r in rows.values())

    put(logs, "click/dt=20251103/hr=09/003.log", click("s2", "a", "new"))
    assert [r.click_a_1 for r in run_hours(spark, logs, out, [("20251103", "09")]).collect()] == ["new"]
    after = files(out)
    own = lambda found, hr: {k: v for k, v in found.items() if f"hr={hr}" in k}
    assert own(after, "08") == own(before, "08")
    assert [L.SEP + "new" + L.SEP in text for _, text in own(after, "09").values()] == [True]


def test_other_hours_are_not_read(spark, tmp_path):
    for hour in range(5):
        put(tmp_path, f"search/dt=1/hr={hour}/a.log", search("s1", "a", "m"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows the scan that ran
    try:
        chosen = read_hours(spark, str(tmp_path), [("1", "1")])
        assert len(chosen.collect()) == 1
        scan = chosen._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numFiles").value() == 1
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
