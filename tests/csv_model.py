"""A slow, sequential, pure-Python reference implementation of CSV ingestion."""

import re
from dataclasses import dataclass, field

from tarn.functions.csv_text import MISSING_VALUES
from tarn.ingest.feeds import FEEDS

FEEDS_BY_FOLDER = {feed.folder: feed for feed in FEEDS}


@dataclass
class ParsedFile:
    is_utf8: bool
    damage: str | None
    header: list[str] = field(default_factory=list)
    records: list[list[str | None]] = field(default_factory=list)

    def padded(self) -> list[list[str | None]]:
        return [
            record + [None] * (len(self.header) - len(record))
            for record in self.records
        ]

    def rows(self) -> list[dict]:
        return [dict(zip(self.header, record)) for record in self.padded()]


def split(text: str) -> tuple[list[list[str]], bool]:
    """Split CSV text into records, and return them with a flag indicating an unterminated quote."""
    records, fields, chars = [], [], []
    in_quotes = field_started = False
    pos = 0
    while pos < len(text):
        char, pair = text[pos], text[pos : pos + 2]
        pos += 1
        if in_quotes:
            if pair == '""':
                pos += 1
            elif char == '"':
                in_quotes = False
                continue
            chars.append(char)
        elif char == '"' and not field_started:
            in_quotes = field_started = True
        elif char == ",":
            fields = [*fields, "".join(chars)]
            chars = []
            field_started = False
        elif char == "\n":
            if fields or field_started:
                records.append([*fields, "".join(chars)])
            fields, chars, field_started = [], [], False
        elif pair != "\r\n":
            chars.append(char)
            field_started = True
    if fields or field_started:
        records.append([*fields, "".join(chars)])
    return records, in_quotes


def parse(content: bytes | None, latin1_fallback: bool = False) -> ParsedFile:
    content = (content or b"").removeprefix(b"\xef\xbb\xbf")
    try:
        text, is_utf8 = content.decode("utf-8"), True
    except UnicodeDecodeError:
        text, is_utf8 = content.decode("latin-1"), False
    lines, has_unterminated_quote = split(text)
    if not is_utf8 and not latin1_fallback:
        return ParsedFile(is_utf8, "bad_encoding")
    if not lines:
        return ParsedFile(is_utf8, "no_header")
    if has_unterminated_quote:
        return ParsedFile(is_utf8, "open_quote")
    if any(len(line) > len(lines[0]) for line in lines):
        return ParsedFile(is_utf8, "long_record")
    records = [
        [None if value in MISSING_VALUES else value for value in line]
        for line in lines[1:]
    ]
    return ParsedFile(is_utf8, None, lines[0], records)


def integer(text):
    matches_format = text is not None and re.fullmatch(r"[+-]?[0-9]+", text)
    return int(text) if matches_format and -(2**63) <= int(text) < 2**63 else None


def number(text):
    matches_format = text is not None and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    )
    return float(text) if matches_format else None


def whole_number(text):
    value = number(text)
    return int(value) if value is not None and value.is_integer() else None


def boolean(text):
    return {"true": True, "false": False}.get((text or "").lower())


def infer_column_type(values: list) -> str:
    non_null = [value for value in values if value is not None]
    if not non_null:
        return "double" if values else "string"
    parsers = {"bigint": integer, "double": number, "boolean": boolean}
    return next(
        (
            dtype
            for dtype, parser in parsers.items()
            if all(parser(v) is not None for v in non_null)
        ),
        "string",
    )


def is_valid_identifier(text) -> bool:
    return text is not None and text.isascii() and text.isidentifier()


@dataclass
class Delivery:
    file_id: int
    folder: str
    file_name: str
    size: int
    table: str | None
    status: str
    fits: bool
    file: ParsedFile


def validate_deliveries(deliveries: list[dict]) -> list[Delivery]:
    """Return the deliveries in arrival order, each with its status and whether its columns match the target table."""
    table_headers, validated = {}, []
    for row in sorted(deliveries, key=lambda row: (row["arrived_at"], row["file_id"])):
        feed = FEEDS_BY_FOLDER.get(row["folder"])
        file = parse(row["file_bytes"], feed is not None and feed.latin1_fallback)
        table, status = None, "ignored"
        if feed is not None and row["file_name"].endswith(".csv"):
            table = feed.table_prefix + row["file_name"].replace(".csv", "").lower()
            has_valid_header = len(set(file.header)) == len(file.header) and set(
                feed.key_of(table)
            ) <= set(file.header)
            status = (
                "bad_name"
                if not is_valid_identifier(table)
                else file.damage or ("ok" if has_valid_header else "bad_header")
            )
        matches_schema = status == "ok" and set(
            table_headers.setdefault(table, file.header)
        ) == set(file.header)
        size = len(row["file_bytes"])
        validated.append(
            Delivery(
                row["file_id"],
                row["folder"],
                row["file_name"],
                size,
                table,
                status,
                matches_schema,
                file,
            )
        )
    return validated


def load(
    deliveries: list[Delivery], folder: str, accept=lambda delivery: delivery.fits
):
    """Upsert a folder's files in order. Return ``{table: {key: (file_id, record_no, row)}}`` and a load report."""
    tables, report = {}, []
    for delivery in deliveries:
        if delivery.folder != folder or delivery.status == "ignored":
            continue
        fallback = "latin1" if FEEDS_BY_FOLDER[folder].latin1_fallback else None
        metadata = (
            delivery.file_id,
            delivery.file_name,
            delivery.table,
            "utf-8" if delivery.file.is_utf8 else fallback,
        )
        if not accept(delivery):
            report.append((*metadata, "skipped", None, None))
            continue
        action = "updated" if delivery.table in tables else "created"
        batch = {}
        for record_no, row in enumerate(delivery.file.rows(), start=1):
            key = tuple(
                row[name] for name in FEEDS_BY_FOLDER[folder].key_of(delivery.table)
            )
            batch.setdefault(key, (delivery.file_id, record_no, row))
        tables.setdefault(delivery.table, {}).update(batch)
        report.append(
            (*metadata, action, len(delivery.file.records), len(tables[delivery.table]))
        )
    return tables, report


def expected_epidemic_records(deliveries: list[Delivery]) -> list[tuple]:
    """Return the table, date, location, cases and deaths for every record in the epidemic tables after loading."""
    records = []
    for table, records_by_key in load(deliveries, "corona")[0].items():
        count_columns = (
            ("TotalCases", "TotalDeaths")
            if table == "worldometer_data"
            else ("Confirmed", "Deaths")
        )
        for _, _, row in records_by_key.values():
            dimensions = map(
                row.get, ("Date", "Country/Region", "Province/State", "County", "State")
            )
            records.append(
                (table, *dimensions, *(number(row.get(name)) for name in count_columns))
            )
    return records
