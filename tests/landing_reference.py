"""A plain-Python, line-by-line statement of the landed-file rules, for checking the Spark jobs.

It scans characters instead of using regular expressions, so it is an
independent restatement of the rules rather than a copy of the library's code.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

HIRES = "hired_employees"
INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)
DIGITS = set("0123456789")


def record(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def split_fields(rec: str, separator: str = ",") -> tuple[list[str], bool]:
    """Fields of a record and whether some quote never closes."""
    fields, i, n, unclosed = [], 0, len(rec), False
    while True:
        if i < n and rec[i] == '"':
            close = rec.find('"', i + 1)
            if close != -1 and rec[close + 1 : close + 2] in ("", separator):
                fields.append(rec[i + 1:close])
                if close + 1 == n:
                    return fields, unclosed
                i = close + 2
                continue
            unclosed = True
        k = rec.find(separator, i)
        if k == -1:
            fields.append(rec[i:])
            return fields, unclosed
        fields.append(rec[i:k])
        i = k + 1


def as_int(text: str, bounds) -> int | None:
    t = text.strip(" ")
    body = t[1:] if t[:1] in ("+", "-") else t
    if not body or not set(body) <= DIGITS:
        return None
    v = int(t)
    return v if bounds[0] <= v <= bounds[1] else None


def as_instant(text: str) -> dt.datetime | None:
    t = text.strip(" ")
    shape = "dddd-dd-ddTdd:dd:ddZ"
    if len(t) != len(shape):
        return None
    for ch, want in zip(t, shape):
        if want == "d":
            if ch not in DIGITS:
                return None
        elif ch != want:
            return None
    try:
        return dt.datetime.strptime(t, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def check_hire(rec: str):
    """(reason or None, rejected, typed fields) for one hire record."""
    return check_hire_fields(*split_fields(rec))


def check_hire_fields(fields: list[str], unclosed: bool):
    """(reason or None, rejected, typed fields) for the fields of one hire record."""
    if unclosed:
        return "unclosed_quote", True, None
    if len(fields) != 5:
        return "field_count", True, None
    ident = as_int(fields[0], INT64)
    if ident is None:
        return "bad_id", True, None
    name = fields[1] or None
    when = as_instant(fields[2]) if fields[2] else None
    dept = as_int(fields[3], INT32) if fields[3] else None
    job = as_int(fields[4], INT32) if fields[4] else None
    reason = None
    if fields[2] and when is None:
        reason = "bad_datetime"
    elif fields[3] and dept is None:
        reason = "bad_department_id"
    elif fields[4] and job is None:
        reason = "bad_job_id"
    return reason, False, (ident, name, when, dept, job)


def hire_records(lines):
    """(file_name, line_no, line, landed_at, record) of every hire record."""
    for file_name, target, line_no, line, landed_at in lines:
        if target == HIRES and record(line) != "":
            yield file_name, line_no, line, landed_at, record(line)


def quarantine(lines):
    out = []
    for file_name, line_no, line, _, rec in hire_records(lines):
        reason, rejected, _ = check_hire(rec)
        if reason is not None:
            out.append((file_name, line_no, line, reason, rejected))
    return out


def accepted(lines):
    out = []
    for file_name, line_no, _, landed_at, rec in hire_records(lines):
        _, rejected, typed = check_hire(rec)
        if not rejected:
            out.append((file_name, line_no, landed_at) + typed)
    return out


def counts_by_file(lines):
    stats = defaultdict(lambda: [None, 0, 0, 0])
    for file_name, target, line_no, line, landed_at in lines:
        if target != HIRES:
            continue
        s = stats[file_name]
        s[0] = landed_at if s[0] is None else max(s[0], landed_at)
        s[1] += 1
        if record(line) != "":
            s[2] += 1
            if check_hire(record(line))[1]:
                s[3] += 1
    return [(f, s[0], s[1], s[2], s[2] - s[3], s[3]) for f, s in stats.items()]


def upsert_hires(lines):
    best = {}
    for file_name, line_no, landed_at, ident, name, when, dept, job in accepted(lines):
        key = (landed_at, file_name, line_no)
        if ident not in best or key > best[ident][0]:
            best[ident] = (key, (ident, name, when, dept, job, file_name, landed_at))
    return [v[1] for v in best.values()]


def upsert_dimensions(lines):
    best = {}
    for file_name, target, line_no, line, landed_at in lines:
        if target not in ("jobs", "departments") or record(line) == "":
            continue
        fields, unclosed = split_fields(record(line))
        if unclosed or len(fields) != 2:
            continue
        ident = as_int(fields[0], INT32)
        if ident is None:
            continue
        key = (landed_at, file_name, line_no)
        if (target, ident) not in best or key > best[(target, ident)][0]:
            best[(target, ident)] = (key, (target, ident, fields[1] or None, file_name))
    return [v[1] for v in best.values()]


def landed_since(lines, after: dt.datetime):
    return [
        (f, n, landed) + tuple(rest)
        for f, n, landed, *rest in accepted(lines)
        if landed > after
    ]
