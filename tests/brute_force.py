"""A plain-Python model of the service's rules, used to check the Spark jobs.

It loads the landing tables into memory and applies each rule row by row, as
literally as possible. It is slow and only meant for the small test tables.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

TOKENS = {
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None", "NaN", "nan",
    "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
}
NUMBER = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
REQUIRED = ("FileName", "SampleName", "CellType", "Status")
EDGE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def read(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def split(line: str) -> list[str]:
    if line.endswith("\r"):
        line = line[:-1]
    return line.split("\t")


def unquote(f: str) -> str:
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        return f[1:-1].replace('""', '"')
    return f


def header_of(line: str) -> list[str]:
    if line.startswith("\ufeff"):
        line = line[1:]
    return [unquote(f) for f in split(line)]


def values_of(line: str) -> list[str | None]:
    return [None if f in TOKENS else f for f in split(line)]


def sheet_values_of(line: str) -> list[str | None]:
    out = []
    for f in split(line):
        u = unquote(f)
        out.append(None if u in TOKENS else u)
    return out


def is_numeric(v: str | None) -> bool:
    return v is not None and NUMBER.fullmatch(v) is not None


def whole(v: str | None) -> int | None:
    if not is_numeric(v):
        return None
    try:
        d = Decimal(v)
    except InvalidOperation:
        return None
    if d.is_zero():
        return 0
    if d.adjusted() > 19:
        return None
    if d != d.to_integral_value():
        return None
    i = int(d)
    return i if -(2**63) <= i < 2**63 else None


def negative(v: str | None) -> bool:
    return is_numeric(v) and Decimal(v) < 0


def strip(s: str | None) -> str | None:
    return None if s is None else s.strip(EDGE)


def sample_id_of(lib: str) -> str:
    return lib.split("_", 1)[0].replace("-", ".")


class Model:
    def __init__(self, folder: str):
        self.folder = folder
        self.submissions = {r["submission_id"]: r for r in read(folder, "submissions")}
        self.source_files = {r["file_id"]: r for r in read(folder, "source_files")}
        self.lines = {"counts": defaultdict(dict), "samples": defaultdict(dict)}
        for role, table in (("counts", "count_lines"), ("samples", "sheet_lines")):
            for r in read(folder, table):
                self.lines[role][r["file_id"]][r["line_no"]] = r["line"]

    # -- files -----------------------------------------------------------------------------

    def file_bytes(self, role: str, file_id: int) -> bytes | None:
        lines = self.lines[role].get(file_id)
        if not lines:
            return None
        return "".join(lines[k] + "\n" for k in sorted(lines)).encode("utf-8")

    def digest(self, role: str, file_id: int):
        b = self.file_bytes(role, file_id)
        if b is None:
            return None
        return len(b), hashlib.md5(b).hexdigest(), hashlib.sha256(b).hexdigest()

    def ingest(self) -> dict[int, dict]:
        out = {}
        for sid, s in self.submissions.items():
            row = {}
            fails = []
            for role, key in (("counts", "counts_file_id"), ("samples", "samples_file_id")):
                d = self.digest(role, s[key])
                exp = (self.source_files.get(s[key]) or {}).get("expected_md5")
                ok = d is not None and exp is not None and d[1] == exp.lower()
                row[f"{role}_sha256"] = d[2] if d else None
                row[f"{role}_md5"] = d[1] if d else None
                row[f"{role}_bytes"] = d[0] if d else None
                if not ok:
                    fails.append(role)
            row["status"] = "FAIL" if fails else "PASS"
            row["failed_file"] = fails[0] if fails else None
            out[sid] = row
        return out

    # -- matrix and sheet ------------------------------------------------------------------

    def matrix(self, file_id: int):
        lines = self.lines["counts"].get(file_id)
        if not lines:
            return None
        header = header_of(lines[0]) if 0 in lines else []
        data = [values_of(lines[k]) for k in sorted(lines) if k >= 1]
        return header, data

    def sheet(self, file_id: int):
        lines = self.lines["samples"].get(file_id)
        if not lines:
            return None
        header = header_of(lines[0]) if 0 in lines else []
        rows = []
        for k in sorted(lines):
            if k < 1:
                continue
            f = sheet_values_of(lines[k])
            row = {}
            for name in REQUIRED:
                pos = header.index(name) if name in header else -1
                row[name] = f[pos] if 0 <= pos < len(f) else None
            rows.append(row)
        return header, rows

    def validate(self, sid: int) -> dict | None:
        s = self.submissions[sid]
        m = self.matrix(s["counts_file_id"])
        sh = self.sheet(s["samples_file_id"])
        if m is None or sh is None:
            return None
        header, data = m
        sheader, rows = sh
        libs = header[2:]
        st = {}
        st["row_width"] = any(len(d) > len(header) for d in data)
        lead_fail = header[:2] != ["EntrezGeneID", "Length"]
        st["leading_columns"] = lead_fail
        missing = [c for c in sorted(REQUIRED) if c not in sheader]
        st["required_columns"] = bool(missing)
        st["non_empty"] = len(data) == 0 or len(rows) == 0
        ids = [whole(d[0] if len(d) > 0 else None) for d in data]
        lens = [whole(d[1] if len(d) > 1 else None) for d in data]
        st["id_present"] = any(i is None for i in ids)
        good = [i for i in ids if i is not None]
        st["id_unique"] = len(good) != len(set(good))
        st["length_present"] = any(v is None for v in lens)
        st["length_positive"] = any(v is not None and v <= 0 for v in lens)
        libs_fail = len(header) < 3
        st["has_libraries"] = libs_fail
        sample_ids = [sample_id_of(x) for x in libs]
        st["library_ids_unique"] = len(sample_ids) != len(set(sample_ids))
        keys = [strip(r["SampleName"]) if r["SampleName"] is not None else "nan" for r in rows]
        st["sheet_ids_unique"] = len(keys) != len(set(keys))
        st["samples_match"] = set(sample_ids) != set(keys)
        first = {}
        for rule, test in (
            ("counts_present", lambda v: v is None),
            ("counts_non_negative", negative),
            ("counts_integral", lambda v: v is not None and whole(v) is None),
        ):
            fail_pos = None
            for p in range(3, len(header) + 1):
                cells = [d[p - 1] if p - 1 < len(d) else None for d in data]
                if any(test(c) for c in cells):
                    fail_pos = p
                    break
            st[rule] = fail_pos is not None
            first[rule] = fail_pos
        nulls = sum(1 for r in rows for c in REQUIRED if r[c] is None)
        frac = nulls / (4 * len(rows)) if rows else None
        st["metadata_null_fraction"] = frac is not None and frac > s["max_metadata_null_fraction"]
        status = {}
        for rule, failed in st.items():
            status[rule] = "FAIL" if failed else "PASS"
        for rule in ("id_present", "id_unique", "length_present", "length_positive",
                     "counts_present", "counts_non_negative", "counts_integral"):
            if lead_fail:
                status[rule] = "SKIP"
        for rule in ("sheet_ids_unique", "samples_match", "metadata_null_fraction"):
            if missing:
                status[rule] = "SKIP"
        for rule in ("library_ids_unique", "samples_match", "counts_present", "counts_non_negative",
                     "counts_integral"):
            if libs_fail:
                status[rule] = "SKIP"
        order = ["row_width", "leading_columns", "required_columns", "non_empty", "id_present", "id_unique",
                 "length_present", "length_positive", "has_libraries", "library_ids_unique",
                 "sheet_ids_unique", "samples_match"]
        failure = next((r for r in order if status[r] == "FAIL"), None)
        if failure is None:
            cands = [(first[r], i, r) for i, r in enumerate(("counts_present", "counts_non_negative",
                                                              "counts_integral")) if status[r] == "FAIL"]
            if cands:
                failure = min(cands)[2]
        if failure is None and status["metadata_null_fraction"] == "FAIL":
            failure = "metadata_null_fraction"
        return {
            "statuses": status,
            "status": "FAIL" if failure else "PASS",
            "first_failure": failure,
            "gene_count": len(data) if not failure else None,
            "sample_count": len(libs) if not failure else None,
            "metadata_null_fraction": frac if not failure else None,
        }

    # -- curated ---------------------------------------------------------------------------

    def curated(self) -> list[int]:
        ing = self.ingest()
        out = []
        for sid in self.submissions:
            v = self.validate(sid)
            if ing[sid]["status"] == "PASS" and v is not None and v["status"] == "PASS":
                out.append(sid)
        return sorted(out)

    def genes(self, sid: int) -> list[tuple]:
        _, data = self.matrix(self.submissions[sid]["counts_file_id"])
        return [(whole(d[0]), whole(d[1])) for d in data]

    def expression(self, sid: int) -> list[tuple]:
        header, data = self.matrix(self.submissions[sid]["counts_file_id"])
        out = []
        for d in data:
            for p in range(3, len(header) + 1):
                lib = header[p - 1]
                out.append((whole(d[0]), sample_id_of(lib), lib, whole(d[p - 1])))
        return out

    def samples(self, sid: int) -> list[tuple]:
        _, rows = self.sheet(self.submissions[sid]["samples_file_id"])
        out = []
        for r in rows:
            ct = strip(r["CellType"])
            st = strip(r["Status"])
            ct = "nan" if ct is None else ct.lower()
            st = "nan" if st is None else st.lower()
            sample = strip(r["SampleName"])
            out.append((r["FileName"], "nan" if sample is None else sample, ct, st, f"{ct}.{st}"))
        return out

    def library_sizes(self) -> dict[tuple, tuple]:
        out = {}
        for sid in self.curated():
            groups = {s[1]: s[4] for s in self.samples(sid)}
            acc = defaultdict(lambda: [0, 0, 0])
            for _, sample, _, v in self.expression(sid):
                a = acc[sample]
                a[0] += v
                a[1] += v > 0
                a[2] += v == 0
            for sample, a in acc.items():
                total = a[0] if -(2**63) <= a[0] < 2**63 else None
                out[(sid, sample)] = (groups.get(sample), total, a[1], a[2])
        return out

    def top_genes(self, k: int = 10) -> dict[tuple, tuple]:
        out = {}
        for sid in self.curated():
            per = defaultdict(list)
            for g, sample, _, v in self.expression(sid):
                per[sample].append((-v, g))
            for sample, items in per.items():
                for rank, (nv, g) in enumerate(sorted(items)[:k], start=1):
                    out[(sid, sample, rank)] = (g, -nv)
        return out

    def daily_counts(self) -> dict:
        subs = sorted(self.submissions.values(), key=lambda r: (r["received_at"], r["submission_id"]))
        best = None
        kept, late = Counter(), Counter()
        import datetime as dt
        for r in subs:
            t = r["retrieved_at"]
            day = t.astimezone(dt.timezone.utc).date()
            if best is not None and t < best - dt.timedelta(days=7):
                late[day] += 1
            else:
                kept[day] += 1
            best = t if best is None else max(best, t)
        return {d: (kept[d], late.get(d, 0)) for d in kept}


def check_rows(model: Model) -> dict[str, dict]:
    """Per check query: {submission_id or (submission_id, position): (checked, failed, extra)}."""
    out = {name: {} for name in (
        "leading_columns", "id_present", "id_unique", "length_present", "length_positive", "has_libraries",
        "library_ids_unique", "required_columns", "sheet_ids_unique", "metadata_null_fraction",
        "counts_present", "counts_non_negative", "counts_integral", "reconcile")}
    for sid, s in model.submissions.items():
        m = model.matrix(s["counts_file_id"])
        sh = model.sheet(s["samples_file_id"])
        if m is not None:
            header, data = m
            n = len(data)
            ids = [whole(d[0] if d else None) for d in data]
            lens = [whole(d[1] if len(d) > 1 else None) for d in data]
            good = [i for i in ids if i is not None]
            libs = header[2:]
            out["leading_columns"][sid] = (1, int(header[:2] != ["EntrezGeneID", "Length"]))
            out["id_present"][sid] = (n, sum(i is None for i in ids))
            out["id_unique"][sid] = (len(good), len(good) - len(set(good)))
            out["length_present"][sid] = (n, sum(v is None for v in lens))
            out["length_positive"][sid] = (n, sum(v is not None and v <= 0 for v in lens))
            out["has_libraries"][sid] = (1, int(len(header) < 3))
            out["library_ids_unique"][sid] = (len(libs), len(libs) - len({sample_id_of(x) for x in libs}))
            for p in range(3, len(header) + 1):
                cells = [d[p - 1] if p - 1 < len(d) else None for d in data]
                lib = header[p - 1]
                out["counts_present"][(sid, p)] = (n, sum(c is None for c in cells), lib)
                out["counts_non_negative"][(sid, p)] = (n, sum(negative(c) for c in cells), lib)
                out["counts_integral"][(sid, p)] = (n, sum(c is not None and whole(c) is None for c in cells), lib)
        if sh is not None:
            sheader, rows = sh
            missing = [c for c in sorted(REQUIRED) if c not in sheader]
            keys = [strip(r["SampleName"]) if r["SampleName"] is not None else "nan" for r in rows]
            nulls = sum(1 for r in rows for c in REQUIRED if r[c] is None)
            frac = nulls / (4 * len(rows)) if rows else None
            out["required_columns"][sid] = (4, len(missing), missing)
            out["sheet_ids_unique"][sid] = (len(rows), len(rows) - len(set(keys)))
            status = "FAIL" if frac is not None and frac > s["max_metadata_null_fraction"] else "PASS"
            out["metadata_null_fraction"][sid] = (len(rows), nulls, frac, status)
        if m is not None and sh is not None:
            mids = {sample_id_of(x) for x in m[0][2:]}
            sids = {strip(r["SampleName"]) if r["SampleName"] is not None else "nan" for r in sh[1]}
            for x in mids - sids:
                out["reconcile"][(sid, x)] = "missing"
            for x in sids - mids:
                out["reconcile"][(sid, x)] = "extra"
    return out
