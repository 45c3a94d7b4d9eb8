"""A slow, pure-Python statement of the landed-page rules, used to check the Spark jobs.

It reads whole tables into pandas and walks them row by row, so it is only fit for the
small test tables.
"""

from __future__ import annotations

import json
import math

import pandas as pd

ABSENT = object()


def parse(body):
    if body is None or (isinstance(body, float) and math.isnan(body)):
        return ABSENT
    try:
        return json.loads(body)
    except ValueError:
        return ABSENT


def listing_audit(pages: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for r in pages.itertuples(index=False):
        j = parse(r.body)
        if r.http_status != 200:
            v, n = "http_error", None
        elif j is ABSENT:
            v, n = "bad_json", None
        elif not isinstance(j, list):
            v, n = "wrong_shape", None
        elif len(j) == 0:
            v, n = "empty", 0
        else:
            v, n = "ok", len(j)
        rows.append(dict(page_id=r.page_id, crawl_id=r.crawl_id, page_no=r.page_no, fetched_at=r.fetched_at, verdict=v, n_events=n, body=j))
    return _accept(pd.DataFrame(rows), {"ok", "empty"}, lambda row: row["verdict"] == "empty")


def board_audit(pages: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for r in pages.itertuples(index=False):
        j = parse(r.body)
        n = last = None
        if r.http_status != 200:
            v = "http_error"
        elif j is ABSENT:
            v = "bad_json"
        elif not isinstance(j, dict):
            v = "wrong_shape"
        elif "error" in j:
            v = "error_body"
        elif "events" not in j and "cursor" not in j:
            v = "no_keys"
        else:
            v = "ok"
            ev = j.get("events")
            n = len(ev) if isinstance(ev, list) else 0
            last = j.get("cursor") in (None, "")
        rows.append(dict(page_id=r.page_id, crawl_id=r.crawl_id, page_no=r.page_no, fetched_at=r.fetched_at, verdict=v, n_events=n, is_last=last, body=j))
    return _accept(pd.DataFrame(rows), {"ok"}, lambda row: bool(row["is_last"]))


def _accept(df: pd.DataFrame, ok: set, ends) -> pd.DataFrame:
    df["accepted"] = False
    good = df[df.verdict.isin(ok)].sort_values(["fetched_at", "page_id"], ascending=[False, True])
    first = good.drop_duplicates(["crawl_id", "page_no"], keep="first")
    df.loc[first.index, "accepted"] = True
    df["ends_crawl"] = [bool(a) and ends(row) for a, (_, row) in zip(df.accepted, df.iterrows())]
    return df


def progress(audit: pd.DataFrame, venue: str) -> pd.DataFrame:
    out = []
    for crawl, g in audit.groupby("crawl_id"):
        acc = g[g.accepted]
        pages = set(acc.page_no)
        ends = acc[acc.ends_crawl].page_no
        end = int(ends.min()) if len(ends) else None
        gap = 0
        while gap in pages:
            gap += 1
        first_gap = gap if end is None or gap < end else None
        if venue == "listing":
            used = gap if end is None else min(end, gap)
        else:
            used = end + 1 if end is not None and end < gap else gap
        used_rows = acc[(acc.page_no >= 0) & (acc.page_no < used)]
        out.append(dict(
            venue=venue, crawl_id=crawl, end_page=end, first_gap=first_gap, pages_used=used,
            complete=end is not None and first_gap is None,
            events=int(used_rows.n_events.fillna(0).sum()), landings=len(g),
            used_pages=sorted(zip(used_rows.page_no, used_rows.page_id)),
        ))
    return pd.DataFrame(out)


def listing_events(audit: pd.DataFrame, prog: pd.DataFrame) -> list[dict]:
    bodies = audit.set_index("page_id").body
    rows = []
    for p in prog.itertuples(index=False):
        for page_no, page_id in p.used_pages:
            for pos, e in enumerate(bodies[page_id]):
                if not isinstance(e, dict) or e.get("closed") is not False:
                    continue
                rows.append(dict(crawl_id=p.crawl_id, page_no=page_no, event_pos=pos, id=e.get("id"), title=e.get("title"), volume=_num(e.get("volume"))))
    return rows


def board_markets(audit: pd.DataFrame, prog: pd.DataFrame) -> list[dict]:
    bodies = audit.set_index("page_id").body
    rows = []
    for p in prog.itertuples(index=False):
        for page_no, page_id in p.used_pages:
            events = bodies[page_id].get("events")
            for epos, e in enumerate(events if isinstance(events, list) else []):
                markets = e.get("markets") if isinstance(e, dict) else None
                for mpos, m in enumerate(markets if isinstance(markets, list) else []):
                    vol = m.get("volume", 0)
                    if isinstance(vol, str):
                        vol = int(vol) if vol.lstrip("-").isdigit() else None
                    elif not isinstance(vol, int) or isinstance(vol, bool):
                        vol = None
                    rows.append(dict(
                        crawl_id=p.crawl_id, page_no=page_no, event_pos=epos, market_pos=mpos,
                        title=e.get("title", ""), event_ticker=e.get("event_ticker", ""),
                        category=e.get("category", ""), volume=vol, status=m.get("status"), ticker=m.get("ticker"),
                        prices=tuple(m.get(k) for k in ("yes_bid_dollars", "yes_ask_dollars", "no_bid_dollars", "no_ask_dollars")),
                    ))
    return rows


def _num(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return None


def crawl_starts(pages: pd.DataFrame) -> dict:
    return pages.groupby("crawl_id").fetched_at.min().to_dict()


def board_state(pages: pd.DataFrame) -> dict:
    audit = board_audit(pages)
    rows = board_markets(audit, progress(audit, "board"))
    starts = crawl_starts(pages)
    best, first, crawls = {}, {}, {}
    for r in rows:
        t = r["ticker"]
        if t is None:
            continue
        order = (starts[r["crawl_id"]], r["crawl_id"], r["page_no"], r["event_pos"], r["market_pos"])
        if t not in best or order > best[t][0]:
            best[t] = (order, r)
        corder = (starts[r["crawl_id"]], r["crawl_id"])
        first[t] = min(first.get(t, corder), corder)
        crawls.setdefault(t, set()).add(r["crawl_id"])
    return {t: (b[1]["status"], b[1]["volume"], first[t][1], b[0][1], len(crawls[t])) for t, b in best.items()}


def board_changes(pages: pd.DataFrame) -> set:
    audit = board_audit(pages)
    prog = progress(audit, "board")
    rows = board_markets(audit, prog)
    starts = crawl_starts(pages)
    done = sorted((starts[c], c) for c in prog[prog.complete].crawl_id)
    state = {}
    for r in sorted(rows, key=lambda r: (r["page_no"], r["event_pos"], r["market_pos"])):
        if r["ticker"] is not None:
            state.setdefault(r["crawl_id"], {})[r["ticker"]] = r
    out = set()
    for (_, prev), (_, cur) in zip(done, done[1:]):
        a, b = state.get(prev, {}), state.get(cur, {})
        for t in set(a) | set(b):
            if t not in a:
                out.add((cur, prev, t, "added"))
            elif t not in b:
                out.add((cur, prev, t, "removed"))
            elif a[t]["status"] != b[t]["status"]:
                out.add((cur, prev, t, "status_changed"))
            elif a[t]["prices"] != b[t]["prices"]:
                out.add((cur, prev, t, "price_changed"))
    return out
