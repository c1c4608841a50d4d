"""Small edge-case datasets: nulls, duplicates, ties, boundary values, malformed text and key skew.

All data, including names and malformed lines, is synthetic.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as parquet
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidetable.jobs import datasets
from tidetable.sources.datasets import Dataset

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MARCH_MS = 1_709_251_200_000
MINUTE_MS = 60_000
NAN, INFINITY = float("nan"), float("inf")

PLACES = [
    "Velmora",
    "Velmora",
    "Velmora",
    "velmora",
    "Velmora ",
    "",
    None,
    "007",
    "a/b=c",
    "砚湫港",
]
NAMES = ["Ada", "ada", "", None, 'Bo "B", \\ Lin', "荻杉"]
SALARIES = [
    Decimal(text) for text in ("0.00", "-450.00", "9999.99", "10000.00", "9999999.99")
]
SEARCHES = ["Tide", "tide ", " TIDE", "tide table", "Émile", "𠮷 x", "", "  ", None]
URLS = ["/a?x=1&y=&=z&&flag", "/b", "/c?", "/d?q=a=b?c&q=%20", None]
MESSAGE_LINES = [
    '{{"id":{id},"name":"N{n}"}}',
    '{{"id":{id},"name":"N{n}"}}',
    ' {{"name":"\\u851a \\"{n}\\"", "more":{{"id":-1}}, "id": {id}}} ',
    '{{"id":{id},"name":null}}',
    '{{"id":{id}}}',
    '{{"id":18446744073709551615,"name":""}}',
    "",
    "  ",
]
MALFORMED_LINES = [
    '{"id":18446744073709551616}',
    '{"id":-1}',
    '{"id":1.0}',
    '{"id":1e2}',
    '{"id":"1"}',
    '{"id":1,"name":7}',
    '{"id":1,"name":',
    '{"id":1}{"id":2}',
    '{"id":1},{"id":2}',
    '[{"id":1}]',
    '{"name":"x"}',
    "{'id':1}",
    "null",
    "\t",
]
DELIMITED_LINES = [
    "emp_id|emp_name|work_place|age|depart|salary",
    "1|Ada|Velmora|25|Audit|9000",
    "1|Ada|Velmora|25|Audit|9000",
    '007| Ada |"a|b"|255|"say ""hi"""|-0.5',
    '2|""||||',
    "3|back\\|砚湫港|0|x|9999999.99",
    '"4"|a|b|"1"|c|"1.25"',
    "",
    "|a|b|1|c|1",
    "-5|a|b|1|c|1",
    "9223372036854775808|a|b|1|c|1",
    "6|a|b|256|c|1",
    "6|a|b| 1|c|1",
    "6|a|b|1|c|1.234",
    "6|a|b|1|c|10000000",
    "6|a|b|1|c|1.",
    "6|a|b|1|c",
    "6|a|b|1|c|1|extra",
    '6|"open|b|1|c|1',
    '6|"a"b|b|1|c|1',
]
JSON_LINES = [
    '{"emp_id":1,"name":"Ada","work_place":"Velmora","age":25,"depart":"Audit","salary":9000}',
    '{"salary":-0.50,"name":"","emp_id":2,"age":null,"other":[1,{"a":"b"}]}',
    '{"emp_id":3,"name":" \\u851a\\\\ \\"12\\" |","emp_name":"ignored"}',
    "",
    '{"name":"no id"}',
    '{"EMP_ID":4}',
    '{"emp_id":"4"}',
    '{"emp_id":4.0}',
    '{"emp_id":4,"name":5}',
    '{"emp_id":4,"depart":{"a":"b"}}',
    '{"emp_id":4,"age":256}',
    '{"emp_id":4,"age":true}',
    '{"emp_id":4,"salary":12.500}',
    '{"emp_id":4,"salary":1e3}',
    '{"emp_id":4,"name":"cut',
    '{"emp_id":4} trailing',
]


class EdgeCaseData:
    """Generated rows for every dataset, in arrival order.

    Args:
        late: whether rows may be hours late or dated before 1970. If false, rows are at most four
            seconds out of order, which is within every job's watermark delay.
    """

    def __init__(self, late: bool, seed: int = 1) -> None:
        self._late = late
        self._random = random.Random(seed)
        self.rows: dict[Dataset, list[tuple]] = {
            datasets.USER_EVENTS: self._timed(900, 4_000, self._user_event),
            datasets.USER_DIRECTORY: self._directory(),
            datasets.TOPIC_MESSAGES: self._with_copies(
                self._timed(450, 2_000, self._message)
            ),
            datasets.ORDER_AMOUNTS: self._with_copies(
                self._timed(240, 5_000, self._amount)
            ),
            datasets.ORDER_ITEMS: self._with_copies(
                self._timed(300, 4_000, self._item)
            ),
            datasets.SENSOR_READINGS: self._timed(700, 500, self._reading),
            datasets.VEHICLE_REPORTS: self._timed(400, 4_000, self._report),
            datasets.EMPLOYEE_INSERTS: [self._insert(index) for index in range(200)],
            datasets.EMPLOYEE_CHANGES: [self._change(index) for index in range(400)],
            datasets.EMPLOYEE_FILE_LINES: self._file_lines(),
            datasets.VIDEO_PLAYS: self._with_copies(
                self._timed(400, 180_000, self._play)
            ),
            datasets.AD_RATES: [
                (1, 81, Decimal("0.0125"), Decimal("0.0007")),
                (2, 81, None, Decimal("99999.9999")),
                (3, 82, Decimal("0.0200"), None),
            ],
        }

    def write(self, data_dir: Path, stage: int = 0, n_stages: int = 1) -> str:
        """Write one of ``n_stages`` equal slices of the data. Static tables are written in full in stage 0."""
        for dataset, rows in self.rows.items():
            if dataset in (
                datasets.USER_DIRECTORY,
                datasets.AD_RATES,
                datasets.EMPLOYEE_FILE_LINES,
            ):
                stage_rows = [] if stage else list(rows)
            else:
                stage_rows = rows[
                    len(rows) * stage // n_stages : len(rows) * (stage + 1) // n_stages
                ]
            random.Random(stage).shuffle(stage_rows)
            write_rows(data_dir, dataset, stage_rows)
        return str(data_dir)

    def _pick(self, values: Sequence):
        return self._random.choice(values)

    def _or_null(self, value: object) -> object:
        return None if self._random.random() < 0.04 else value

    def _key(self, upper_bound: int) -> int | None:
        """Return a skewed, nullable key. One hot value accounts for over a third of the rows."""
        return self._or_null(
            1
            if self._random.random() < 0.4
            else self._random.randrange(-2, upper_bound)
        )

    def _timed(
        self, n_rows: int, step_ms: int, make_row: Callable[[int, int, datetime], tuple]
    ) -> list[tuple]:
        """Generate rows arriving around the start of March, with tied and whole-second timestamps."""
        rows = []
        arrival_ms = MARCH_MS - n_rows * step_ms * 2 // 3 // 1000 * 1000
        for index in range(n_rows):
            arrival_ms += self._pick([0, step_ms, step_ms, 2 * step_ms])
            event_ms = arrival_ms - self._pick([0, 0, 1, 1_000, 2_000, 4_000])
            if self._late and self._random.random() < 0.2:
                event_ms -= (
                    self._pick([-1, 1, 2, 3, 5, 8, 14, 25, 1_500, 3_000]) * MINUTE_MS
                )
                if self._random.random() < 0.15:
                    event_ms = self._pick(
                        [0, 1, -1, 3_000, -4_000, -300_000, -86_400_001]
                    )
            rows.append(make_row(index, event_ms, ms_to_timestamp(arrival_ms)))
        return rows

    def _with_copies(self, rows: list[tuple]) -> list[tuple]:
        delivered = []
        for row in rows:
            delivered.append(row)
            if self._random.random() < 0.08:
                delivered.append(self._pick(delivered) if self._late else row)
        return delivered

    def _user_event(self, index: int, event_ms: int, arrival: datetime) -> tuple:
        kind = self._pick(
            [
                "view",
                "view",
                "search",
                "tap",
                "tap",
                "buy",
                "error",
                "error",
                "logout",
                None,
            ]
        )
        details_by_kind = {
            "view": URLS,
            "search": SEARCHES,
            "error": ["é" * 256, "x" * 511, "x" * 1024, None],
        }
        detail = self._pick(details_by_kind.get(kind, [None, "t" * 256]))
        if index // 25 in (11, 12, 23, 35):
            kind = "search"
            detail = self._pick(["Rush", "rush", f"wave {index // 300}"])
        count = self._pick([1, 1, 2, 0, -1, 2**31 - 1, None])
        return (
            index * 3,
            self._key(12),
            self._or_null(event_ms),
            count,
            kind,
            detail,
            arrival,
        )

    def _directory(self) -> list[tuple]:
        names = [*NAMES, "long " * 8_000]
        age_bands = ["18-24", "65+", "unknown", None]
        return [
            (user_id, names[user_id % len(names)], self._pick(age_bands))
            for user_id in [-2, *range(1, 8), 99]
        ]

    def _message(self, index: int, event_ms: int, arrival: datetime) -> tuple:
        lines = [
            self._pick(MESSAGE_LINES).format(id=self._random.randrange(4, 30), n=index)
            for _ in range(self._pick([1, 1, 2, 4]))
        ]
        if index % 70 == 0 or 200 <= index < 260:
            lines.insert(1, MALFORMED_LINES[index % len(MALFORMED_LINES)])
        topic = self._pick(["user_updates"] * 8 + ["heartbeat", "User_updates"])
        return (
            index * 2,
            topic,
            self._pick([0, 0, 0, 0, 7]),
            arrival,
            self._or_null("\n".join(lines)),
        )

    def _order(self, index: int) -> int | None:
        return self._or_null(self._pick([1, 2 + index // 4, 2 + index // 30]))

    def _amount(self, index: int, event_ms: int, arrival: datetime) -> tuple:
        amount = self._pick([22.25, 22.25, 7.5, 0.0, -3.0, NAN, INFINITY, None])
        return self._order(index), amount, self._or_null(event_ms), arrival

    def _item(self, index: int, event_ms: int, arrival: datetime) -> tuple:
        return (
            self._order(index * 4 // 5),
            self._key(5),
            self._or_null(event_ms),
            arrival,
        )

    def _reading(self, index: int, event_ms: int, arrival: datetime) -> tuple:
        sensor = self._pick(["kiln", "kiln", "kiln", "Kiln", "hall.t1", "", None])
        normal_temperatures = [20.0 + 0.25 * step for step in range(8)]
        temperature = self._pick(
            [*normal_temperatures * 3, 25.25, 80.0, 850.0, -0.0, NAN, -INFINITY, None]
        )
        return index * 3, sensor, self._or_null(event_ms), temperature, arrival

    def _report(self, index: int, event_ms: int, arrival: datetime) -> tuple:
        time_strings = [
            "2024-02-29 23:59",
            "1970-01-01 00:00",
            "1969-12-31 23:59",
            "2023-02-29 10:00",
            "",
            None,
        ]
        time_strings += [
            "2024-03-10 02:30",
            "2024-01-01 24:00",
            " 2024-01-01 10:00",
            "2024-1-1 1:00",
        ]
        time_strings += [
            "2024-01-01 10:00\n",
            "2024-01-01 10:00:00",
            "２０２４-01-01 10:00",
            "9999-12-31 23:59",
        ]
        distance = self._pick(
            [index // 2 * 2_500.0] * 12 + [0.0, index * 1_250.0 + 30_000, NAN, None]
        )
        speed = self._pick(
            [float(self._random.randrange(150))] * 3 + [NAN, INFINITY, None]
        )
        return (
            index * 3,
            self._key(4),
            self._pick(time_strings),
            distance,
            speed,
            arrival,
        )

    def _employee(self) -> tuple:
        emp_id = self._key(8)
        name = self._pick(NAMES)
        place = self._pick(PLACES)
        if emp_id == 1 and self._random.random() < 0.8:
            name, place = "Ada", "Velmora"
        department = self._pick(
            ["Support", "Logistics", "Logistics", "support", "", None]
        )
        return (
            emp_id,
            name,
            place,
            self._pick([19, 59, 60, None]),
            department,
            self._pick([*SALARIES, None]),
        )

    def _insert(self, index: int) -> tuple:
        age_days = self._pick([1, 1, 90, 180, 183, 200, 261, 365, 420])
        inserted_at = ms_to_timestamp(MARCH_MS) - timedelta(
            days=age_days - 1, microseconds=self._pick([-1, 0, 1])
        )
        return index * 3, *self._employee(), self._pick([1, 2, 2, 3, None]), inserted_at

    def _change(self, index: int) -> tuple:
        sign = self._pick([1] * 10 + [-1] * 9 + [0, 2, None])
        return index * 3, *self._employee(), sign, self._pick([1, 1, 2, None])

    def _file_lines(self) -> list[tuple]:
        files = {
            "staff 1+%41.csv": [line.replace("|", ",") for line in DELIMITED_LINES],
            "_名册.tsv": [line.replace("|", "\t") for line in DELIMITED_LINES],
            "in/staff=2.json": JSON_LINES,
            "staff.csv.bak": ["1,a,b,1,c,1"],
        }
        return [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, 1)
        ]

    def _play(self, index: int, event_ms: int, arrival: datetime) -> tuple:
        parent_id = self._pick([None, 0, 0, index, index + 1, index - 1, 9_999])
        start_ts = ms_to_timestamp(event_ms) + timedelta(
            microseconds=self._pick([0, 0, 0, 1])
        )
        return (
            index,
            self._key(6),
            self._key(14),
            index - 1 if 0 < index < 70 else parent_id,
            self._or_null(start_ts),
            self._pick([180_000, 360_000, 1, 2_000_000, 0, -1, None]),
            self._pick([1, 1, 2, 3, 44, None]),
            self._pick([0, 999, 2_500, 5_000, 5_001, 2**31 - 1, -1, None]),
            arrival,
        )


def ms_to_timestamp(time_ms: int) -> datetime:
    """Convert epoch milliseconds to a UTC timestamp."""
    return EPOCH + timedelta(milliseconds=time_ms)


def write_rows(data_dir: Path, dataset: Dataset, rows: Sequence[tuple]) -> str:
    """Append rows to a dataset as a new Parquet file."""
    dataset_dir = Path(dataset.path(str(data_dir)))
    dataset_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(dataset.schema))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    parquet.write_table(table, dataset_dir / "_arriving")
    (dataset_dir / "_arriving").rename(
        dataset_dir / f"{len(list(dataset_dir.iterdir())):04d}.parquet"
    )
    return str(data_dir)
