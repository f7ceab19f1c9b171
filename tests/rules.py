"""Plain-Python statements of the rules, used as brute-force checks on small tables."""

from __future__ import annotations

import math
import re
import unicodedata
from email.utils import parseaddr

import pandas as pd

STRIPPED = ["text", "subject", "sender", "receiver", "dataset_name"]
URGENCY = ["urgent", "immediately", "asap", "hurry", "expires", "deadline", "limited time", "act now", "last chance", "today only", "expiring", "respond now"]
FINANCIAL = ["bank", "account", "credit", "debit", "paypal", "wire transfer", "payment", "invoice", "billing", "refund", "transaction", "social security", "routing number"]
ACTION = ["click here", "click the link", "verify", "confirm", "login", "log in", "sign in", "update your", "validate", "submit", "download", "install"]
THREAT = ["suspended", "locked", "unauthorized", "security alert", "hacked", "compromised", "breach", "violation", "illegal", "lawsuit"]
PRIZE = ["winner", "you have won", "prize", "lottery", "congratulations", "you have been selected", "free gift", "reward", "million dollars"]
FREE = ["gmail.com", "yahoo.com", "hotmail.com", "outlook.com", "aol.com", "mail.com", "protonmail.com", "icloud.com", "live.com", "msn.com", "ymail.com", "inbox.com"]


def _s(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return str(v).strip()


def addresses(values: pd.Series) -> pd.DataFrame:
    """Name, address and domain of stripped header values, as the standard parser reads them."""
    known = values[values.notna() & ~values.str.lower().isin(["", "null", "none", "nan"])]
    read = pd.DataFrame([parseaddr(v) for v in known], index=known.index, columns=["name", "email"], dtype=object)
    read = pd.DataFrame({"name": read["name"].str.strip(), "email": read["email"].str.lower()})
    read["domain"] = read["email"].str.extract(r"@([a-z0-9.\-]+\.[a-z]{2,})", expand=False)
    return read.astype(object).where(read.notna() & (read != ""), None).reindex(values.index).astype(object).where(lambda x: x.notna(), None)


def clean(raw: pd.DataFrame) -> pd.DataFrame:
    df = raw.copy()
    for c in STRIPPED:
        df[c] = df[c].map(_s).astype(object)
    df = df[~df["text"].map(lambda v: (v or "").lower() in {"", "null", "empty", "nan", "none"})]
    df = df[df["label"].notna()].copy()
    df["label"] = df["label"].astype(int)
    df["rank"] = df["split"].map(lambda s: 0 if s == "train" else 1 if s == "test" else 2)
    df = df.sort_values(["rank", "row_id"])
    df = df.drop_duplicates(subset=["text", "subject", "sender"], keep="first")
    for who in ("sender", "receiver"):
        df = df.join(addresses(df[who]).add_prefix(f"{who}_"))
    return df.drop(columns=["rank"])


def kw(s: str, words) -> float:
    low = s.lower()
    return float(sum(1 for w in words if w in low))


def signals(text, subject, domain, name, urls) -> list[float]:
    t = text or ""
    s = subject or ""
    d = (domain or "").lower()
    u = 0.0 if urls is None or (isinstance(urls, float) and math.isnan(urls)) else float(urls)
    words = float(max(len(t.split()), 1))
    chars = float(len(t))
    return [
        chars, words, chars / words, float(t.count("!")), float(t.count("?")),
        len(re.findall(r"\b[A-Z]{2,}\b", t)) / words,
        1.0 if re.search(r"<[a-zA-Z/][^>]*>", t) else 0.0,
        kw(t, URGENCY), kw(t, FINANCIAL), kw(t, ACTION), kw(t, THREAT), kw(t, PRIZE),
        float(len(s)), float(s.count("!")), 1.0 if (s.upper() == s and len(s) > 3) else 0.0,
        kw(s, URGENCY), kw(s, ACTION),
        1.0 if d in FREE else 0.0, 1.0 if re.search(r"\d", d) else 0.0,
        0.0 if name is None else 1.0,
        u, u / words,
    ]


def terms(value) -> list[str]:
    if not value:
        return []
    low = unicodedata.normalize("NFKD", value.lower())
    low = "".join(c for c in low if not unicodedata.combining(c))
    toks = re.findall(r"(?u)\b\w\w+\b", low)
    return toks + [a + " " + b for a, b in zip(toks, toks[1:])]


def vocabulary(docs: list, min_df: int, max_terms: int) -> dict[str, tuple[int, int, float]]:
    from collections import Counter

    df, total = Counter(), Counter()
    for d in docs:
        ts = terms(d)
        total.update(ts)
        df.update(set(ts))
    kept = [t for t in df if df[t] >= min_df]
    kept.sort(key=lambda t: (-total[t], t))
    kept = sorted(kept[:max_terms])
    n = len(docs)
    return {t: (df[t], total[t], math.log((1 + n) / (1 + df[t])) + 1) for t in kept}


def tfidf(value, vocab: dict, offset: int, order: dict) -> dict[int, float]:
    from collections import Counter

    counts = Counter(t for t in terms(value) if t in vocab)
    raw = {order[t] + offset: (1 + math.log(c)) * vocab[t][2] for t, c in counts.items()}
    norm = math.sqrt(sum(v * v for v in raw.values()))
    return {k: v / norm for k, v in raw.items()} if norm else {}
