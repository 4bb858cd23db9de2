"""Plain-Python statement of the payload and landing-line rules, row by row.

Tests run the Spark jobs and compare them with these functions over small
tables. Each function restates one rule directly from its definition, with
no Spark and no shared code.
"""

import datetime as dt
import json
import re

CARRIER_WORDS = ("USPS", "DHL", "COR", "EXPRESS_POST")
STATUS_WORDS = ("Delivered", "En Route", "Shipped", "Returned_to_sender")


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def char_count(b):
    if b is None:
        return None
    b = bytes(b)
    i = n = 0
    while i < len(b):
        x = b[i]
        i += 2 if 0xC2 <= x <= 0xDF else 3 if 0xE0 <= x <= 0xEF else 4 if 0xF0 <= x <= 0xF4 else 1
        n += 1
    return n


def printable(t):
    return None if t is None else "".join(c if 0x20 <= ord(c) <= 0x7E else "|" for c in t)


def clean(s):
    if s is None:
        return None
    s = s.replace("|", " ")
    while s and s[0] in " |*$":
        s = s[1:]
    while s and s[-1] in " |*$":
        s = s[:-1]
    while "  " in s:
        s = s.replace("  ", " ")
    s = s.strip(" ")
    return s or None


def clean_items(s):
    c = clean(s)
    if c is None:
        return None
    if len(c) >= 3 and c[0].isascii() and c[0].isupper() and c[1].isascii() and c[1].isupper() and "a" <= c[2] <= "z":
        c = c[1:]
    c = c.strip(" ")
    return c or None


def _is_cap(ch):
    return "A" <= ch <= "Z"


def tracking(p):
    if p is None:
        return None, None
    for i in range(len(p) - 1):
        if p[i : i + 2] != "TR":
            continue
        for caps in (3, 2):
            j = i + 2
            letters = p[j : j + caps]
            if len(letters) == caps and all(_is_cap(c) for c in letters):
                k = j + caps
                e = k
                while e < len(p) and p[e].isdigit() and p[e].isascii():
                    e += 1
                if e > k:
                    return p[i:e], e
    return None, None


def _word_char(ch):
    return ch.isascii() and (ch.isalnum() or ch == "_")


def carrier(p):
    if p is None:
        return None, None
    best = None
    for w in CARRIER_WORDS:
        start = 0
        while True:
            i = p.find(w, start)
            if i < 0:
                break
            before_ok = i == 0 or not _word_char(p[i - 1])
            after_ok = i + len(w) == len(p) or not _word_char(p[i + len(w)])
            if before_ok and after_ok:
                if best is None or i < best[1]:
                    best = (w, i)
                break
            start = i + 1
    if best is None:
        return None, None
    return best[0], best[1]


def status(p):
    if p is None:
        return None
    r = p.rstrip(" ")
    for w in STATUS_WORDS:
        if r.endswith(w):
            return w
    return None


def destination(p):
    st = status(p)
    if st is None:
        return None
    q = p.rstrip(" ")[: -len(st)]
    while q and q[-1] in "$| ":
        q = q[:-1]
    if len(q) >= 3 and all(_is_cap(c) for c in q[-3:]):
        return q[-3:]
    if len(q) >= 2 and all(_is_cap(c) for c in q[-2:]):
        return q[-2:]
    return None


def fields(text):
    """The six fields of a decoded payload, as a dict."""
    p = printable(text)
    tid, t_end = tracking(p)
    car, c_start = carrier(p)
    st = status(p)
    dst = destination(p)
    event = None
    if tid is not None and car is not None and c_start > t_end:
        event = clean(p[t_end:c_start])
    items = None
    if car is not None and st is not None:
        r = p.rstrip(" ")
        if dst is None:
            end = len(r) - len(st)
        else:
            end = None
            for i in range(len(r)):
                for caps in (3, 2):
                    letters = r[i : i + caps]
                    if len(letters) == caps and all(_is_cap(c) for c in letters):
                        k = i + caps
                        while k < len(r) and r[k] in "$| ":
                            k += 1
                        if r.startswith(st, k):
                            end = i
                            break
                if end is not None:
                    break
        c_end = c_start + len(car)
        if end > c_end:
            items = clean_items(p[c_end:end])
    return {
        "tracking_id": tid,
        "event_message": event,
        "carrier": car,
        "item_list": items,
        "destination_code": dst,
        "shipment_status": st,
    }


# -- landing lines ---------------------------------------------------------------

_TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")


def parse_ts(s):
    m = _TS.match(s)
    if not m:
        return None
    y, mo, d, h, mi, sec = (int(m.group(i)) for i in range(1, 7))
    frac = m.group(7) or ""
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    zone = m.group(8)
    if zone == "Z":
        off = dt.timedelta(0)
    else:
        sign = 1 if zone[0] == "+" else -1
        off = sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    try:
        local = dt.datetime(y, mo, d, h, mi, sec, micros)
    except ValueError:
        return None
    return (local - off).replace(tzinfo=None)


def _reject(name):
    raise ValueError(f"not JSON: {name}")


def line_verdict(line):
    """None for a blank line, else (reason or None, landing dict or None)."""
    if line.strip(" \t\r\n\f\v") == "":
        return None
    try:
        obj = json.loads(line, parse_constant=_reject)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    out = {}
    for name in ("topic", "message_key", "message_value"):
        v = obj.get(name)
        if v is not None and not isinstance(v, str):
            return "malformed", None
        out[name] = v
    for name, lo, hi in (("partition", -(2**31), 2**31 - 1), ("message_size_bytes", -(2**31), 2**31 - 1), ("offset", -(2**63), 2**63 - 1)):
        v = obj.get(name)
        if v is not None and (isinstance(v, bool) or not isinstance(v, int) or not lo <= v <= hi):
            return "malformed", None
        out[name] = v
    for name in ("kafka_timestamp", "ingested_at"):
        v = obj.get(name)
        if v is not None:
            if not isinstance(v, str) or parse_ts(v) is None:
                return "malformed", None
            v = parse_ts(v)
        out[name] = v
    for name in ("topic", "partition", "offset", "kafka_timestamp", "ingested_at", "message_value"):
        if out[name] is None:
            return "missing_" + name, out
    return None, out
