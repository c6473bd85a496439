"""Plain-Python restatements of the loader's rules, used only as test oracles.

They work record by record on small inputs built by the tests, so they can be read
line by line against the rules; the library itself never runs this code.
"""

from __future__ import annotations

import json
import math
import re

ENTITIES = ("business", "user", "review", "tip", "checkin", "photos")
WS = "".join(chr(i) for i in range(33))

FIELDS = {
    "business": [("business_id", "s"), ("name", "s"), ("neighborhood", "s"), ("address", "s"),
                 ("city", "s"), ("state", "s"), ("postal_code", "s"), ("latitude", "d"),
                 ("longitude", "d"), ("stars", "d"), ("review_count", "i"), ("is_open", "i"),
                 ("attributes", "o"), ("categories", "as"), ("hours", "o")],
    "user": [("user_id", "s"), ("name", "s"), ("review_count", "i"), ("yelping_since", "s"),
             ("friends", "as"), ("useful", "i"), ("funny", "i"), ("cool", "i"), ("fans", "i"),
             ("elite", "ai"), ("average_stars", "d")]
            + [(c, "i") for c in ("compliment_hot", "compliment_more", "compliment_profile",
                                  "compliment_cute", "compliment_list", "compliment_note",
                                  "compliment_plain", "compliment_cool", "compliment_funny",
                                  "compliment_writer", "compliment_photos")],
    "review": [("review_id", "s"), ("user_id", "s"), ("business_id", "s"), ("stars", "i"),
               ("date", "s"), ("text", "s"), ("useful", "i"), ("funny", "i"), ("cool", "i")],
    "tip": [("text", "s"), ("date", "s"), ("likes", "i"), ("business_id", "s"), ("user_id", "s")],
    "checkin": [("business_id", "s"), ("time", "m")],
    "photos": [("business_id", "s"), ("photo_id", "s"), ("caption", "s"), ("label", "s")],
}
REQUIRED = {
    "business": ["business_id", "name"], "user": ["user_id"],
    "review": ["review_id", "user_id", "business_id", "date", "text", "useful", "funny", "cool"],
    "tip": ["business_id", "user_id"], "checkin": ["business_id", "time"],
    "photos": ["business_id", "photo_id"],
}
PROMOTED = {"businessacceptscreditcards": "b", "restaurantspricerange2": "i", "wifi": "s",
            "businessparking_garage": "b", "businessparking_street": "b",
            "businessparking_validated": "b", "businessparking_lot": "b",
            "businessparking_valet": "b", "bikeparking": "b",
            **{d: "s" for d in ("monday", "tuesday", "wednesday", "thursday", "friday",
                                "saturday", "sunday")}}


class _Int(int):
    """An integer that was written without fraction or exponent."""


def _reject(x):
    raise ValueError(x)


def loads(text):
    """Strict RFC 8259 parse; integers written plainly come back as _Int."""
    return json.loads(text, parse_int=_Int, parse_constant=_reject)


def frame(text):
    pieces = re.split(r"(?<=\})\r?\n", text)
    out = []
    for i, p in enumerate(pieces):
        t = p.strip(WS)
        if t:
            out.append((t, i < len(pieces) - 1))
    return out


def entity_of(member):
    base = member.rsplit("/", 1)[-1]
    return base[:-5] if base.endswith(".json") else base


def is_int(v):
    return isinstance(v, _Int) and -(2 ** 63) <= v < 2 ** 63


def kind_ok(v, k):
    if k == "s":
        return isinstance(v, str)
    if k == "b":
        return isinstance(v, bool)
    if k == "i":
        return is_int(v)
    if k == "d":
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    if k == "as":
        return isinstance(v, list) and all(x is None or isinstance(x, str) for x in v)
    if k == "ai":
        return isinstance(v, list) and all(x is None or is_int(x) for x in v)
    if k == "o":
        return isinstance(v, dict)
    if k == "m":
        return isinstance(v, dict) and all(
            d is None or (isinstance(d, dict) and all(n is None or is_int(n) for n in d.values()))
            for d in v.values())
    raise ValueError(k)


def flatten(obj):
    """Leaves as {flat_key: (path, value)}; greatest path wins a shared flat key."""
    out = {}

    def walk(o, path, parent):
        for k, v in o.items():
            p = path + [k]
            if isinstance(v, dict):
                walk(v, p, k)
            else:
                fk = k.lower() if parent is None else parent.lower() + "_" + k.lower()
                dotted = ".".join(p)
                if fk not in out or dotted > out[fk][0]:
                    out[fk] = (dotted, v)

    if isinstance(obj, dict):
        walk(obj, [], None)
    return out


def join_list(a):
    if a is None:
        return ""
    return ",".join("null" if x is None else str(x) for x in a)


def merged(doc):
    m = {k: (v, "attributes") for k, (_, v) in flatten(doc.get("attributes")).items()}
    m.update({k: (v, "hours") for k, (_, v) in flatten(doc.get("hours")).items()})
    m["categories"] = (join_list(doc.get("categories")), "categories")
    return m


def reason(entity, text):
    try:
        doc = loads(text)
    except ValueError:
        return "malformed", None
    if not isinstance(doc, dict):
        return "malformed", None
    for f in REQUIRED[entity]:
        if doc.get(f) is None:
            return "missing", doc
    for f, k in FIELDS[entity]:
        if doc.get(f) is not None and not kind_ok(doc[f], k):
            return "type", doc
    if entity == "business":
        m = merged(doc)
        for key, k in PROMOTED.items():
            if key in m and m[key][0] is not None and not kind_ok(m[key][0], k):
                return "type", doc
    return None, doc


def same(a, b):
    """Equality with NaN equal to NaN."""
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b
