"""Daily files are loaded once, whatever their columns, and corrections replace their date."""

import datetime as dt
from pathlib import Path

from tillroll.plans import daily_files


def _write(folder, day, number, text):
    path = Path(folder) / "daily" / day / f"orders_{number}.csv"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


OLD = "order_id,customer_id,order_date,total_amount,status,updated_at\n"
NEW = "updated_at,payment_method,status,total_amount,order_date,customer_id,order_id\n"


def test_files_are_loaded_once_and_corrected(spark, scratch_dir):
    folder, table = f"{scratch_dir}/daily", f"{scratch_dir}/table"
    load = lambda: daily_files.load_daily_files(spark, folder, table)
    rows = lambda: sorted((r.drop_date.isoformat(), r.order_id, r.total_amount, r.payment_method) for r in daily_files.read_daily_table(spark, table).collect())
    assert load() == [] and rows() == []
    _write(scratch_dir, "2021/12/31", 1, OLD + '1,7,2021-12-31,"9.5",shipped,2021-12-31 10:00:00\n' * 2)
    _write(scratch_dir, "2024/03/01", 1, NEW + "2024-03-01 10:00:00,card,shipped,ERR,2024-03-01,7,2\n")
    _write(scratch_dir, "2024/03/02", 1, NEW + "2024-03-02 10:00:00,card,shipped,3,2024-03-02,7,3\n")
    _write(scratch_dir, "2024/03/02", 9, NEW + "2024-03-02 10:00:00,cash,shipped,4,2024-03-02,7,3\n")
    _write(scratch_dir, "2024/03/02", 10, NEW + "2024-03-02 10:00:00,cash,shipped,5,2024-03-02,7,3\n")
    (Path(folder) / "2024/03/02/notes.csv").write_text("a\n1\n")
    first = [("2021-12-31", 1, 9.5, None)] * 2
    assert load() == ["2021-12-31", "2024-03-01", "2024-03-02"]
    assert rows() == [*first, ("2024-03-01", 2, None, "card"), ("2024-03-02", 3, 5.0, "cash")]
    assert load() == []
    _write(scratch_dir, "2024/03/01", 2, NEW)  # a correction without rows
    _write(scratch_dir, "2024/03/02", 2, OLD)  # older than the one that was loaded
    _write(scratch_dir, "2024/03/03", 1, "")
    assert load() == ["2024-03-01", "2024-03-03"] and load() == []
    assert rows() == [*first, ("2024-03-02", 3, 5.0, "cash")]
    _write(scratch_dir, "2024/03/01", 3, NEW + "2024-03-01 10:00:00,card,shipped,1,2024-03-01,7,2\n")
    assert load() == ["2024-03-01"] and rows()[2] == ("2024-03-01", 2, 1.0, "card")
    found = daily_files.read_daily_table(spark, table).where("order_id = 1").first()
    assert (found.order_date, found.order_month, found.order_year) == (dt.datetime(2021, 12, 31), 12, 2021)
