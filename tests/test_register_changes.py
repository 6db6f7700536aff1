"""The monthly feed of exceptions against registers rebuilt for every month."""
from pyspark.sql import functions as F

from refundlens import case_jobs, jobs
from refundlens.sources.tables import load_tables


def test_changes_equal_registers_rebuilt_every_month(spark, data_dir, tmp_path):
    tables = load_tables(spark, f"{data_dir}/sf0.001", ["tickets", "shop_orders", "products"])
    # Copies made up for the test: the old system exported some tickets earlier, with the opposite replacement flag.
    earlier = tables["tickets"].where("source_system = 'helpdesk' AND pmod(export_seq, 2) = 0").withColumns({
        "source_system": F.lit("legacy_fd"), "exported_at": F.col("exported_at") - F.expr("INTERVAL '60' DAY"), "export_seq": -F.col("export_seq"),
        "replacement_issued": F.when(F.col("replacement_issued") == "Y", "N").otherwise("Y")})
    root = f"{tmp_path}/whole"
    tables["tickets"].union(earlier).write.parquet(f"{root}/tickets.parquet")
    tables["shop_orders"].write.parquet(f"{root}/shop_orders.parquet")
    tables["tickets"] = spark.read.parquet(f"{root}/tickets.parquet")
    got = {(r.as_of_month, r.ticket_id): (r.old_class, r.new_class, r.change) for r in case_jobs.exception_register_changes(spark, root).collect()}
    month = F.date_format("exported_at", "yyyy-MM")
    months = sorted(r[0] for r in tables["tickets"].select(month).distinct().collect())
    before, want = {}, {}
    for now in months:
        for name, table in tables.items():
            part = table.where(month <= now) if name == "tickets" else table
            part.write.parquet(f"{tmp_path}/{now}/{name}.parquet")
        register = {r.ticket_id: r.exception_class for r in jobs._register(spark, f"{tmp_path}/{now}", rank=False).select("ticket_id", "exception_class").collect()}
        for ticket in before.keys() | register.keys():
            old, new = before.get(ticket), register.get(ticket)
            if old != new:
                want[now, ticket] = (old, new, "raised" if old is None else "withdrawn" if new is None else "reclassified")
        before = register
    assert got == want
    assert {c for *_, c in got.values()} == {"raised", "reclassified", "withdrawn"}
