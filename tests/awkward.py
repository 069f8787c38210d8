"""Small versions of all input tables, covering many edge cases.

All names, identifiers, model replies and corrupted text here are synthetic test data.
"""

import json
import math
from decimal import Decimal

from tests.helpers import at

ALPHA, BETA, GAMMA, IDLE, FORMER = (letter * 18 + "01" for letter in "ABCDE")

PHRASES = [
    ("Oil", "Oil", 3),
    (" crude ", "Oil", 1),
    ("CRUDE", "Oil", 2),
    ("crude oil", "Oil", 2),
    ("DAX", "DAX", 3),
    ("DAX", "DAX", 3),
    ("EUR/USD", "EUR_USD", 3),
    ("CAC 40", "CAC40", 3),
    ("European equities", "DAX", 1),
    ("European equities", "CAC40", 1),
    ("fear gauge", "VSTOXX", 2),
    ("central bank", "None", 3),
    ("€", "EUR_USD", 1),
]

TEXTS = [
    "Crude oil climbs; crude stocks fall",
    "DAX and oil both slide",
    "Turmoil at the flower show",
    "Central-bank speech lifts Northwind Trading Ltd and NORTHWIND",
    "EUROPEAN\N{NO-BREAK SPACE}EQUITIES\nRALLY 📈",
    "  EUR/USD at 1.10, says Société Générale du Nord SA ",
    "EUR/USD/JPY basket",
    "Fear gauge jumps 12%",
    "cac-40 flat",
    "Ёлка Холдинг buys crude",
    "filler " * 3000 + "Blue River Mining bets on the DAX",
    "",
    "   ",
    None,
    "dax and oil both slide",
    "😀 oil",
    "\N{FULLWIDTH TILDE} oil",
]

LABELS = [
    (1, "Oil"),
    (0, None),
    (None, None),
    (1, "None"),
    (2, "dax"),
    (1, "DAX"),
    (1, None),
]

# Daylight saving time started in much of Europe at 02:00 on 30 March.
HEADLINES = [
    (
        100 - 3 * i,
        TEXTS[i % len(TEXTS)] if i < 40 else TEXTS[1],
        *LABELS[i % len(LABELS)],
        "wire",
        None if i % 5 == 0 else at(30, i % 4, 30, month=3),
        at(1 + i % 28, i % 24, month=3 if i % 3 else 1),
    )
    for i in range(60)
]
BURST_HEADLINES = [
    (200 + i, f"Oil port {i} shut", 1, "Oil", "wire", None, at(31, month=3))
    for i in range(6)
]

RELEVANCE_REPLIES = [
    '{"relevant": "1"}',
    '{"relevant": 1}',
    ' {"draft": {"relevant": "0"}, "relevant": "1"}\n',
    '{"relevant": "0"}',
    '{"relevant": "\\u0031"}',
    '{"relevant": "1"} and that is final',
    '{"relevant": "1"}, {"relevant": "1"}',
    '{"relevant": "1"}]',
    "{'relevant': '1'}",
    '[{"relevant": "1"}]',
    '{"relevant": 1.0}',
    '{"relevant": true}',
    '{"relevant": null}',
    '{"RELEVANT": "1"}',
    '{"relevant": "1"',
    "null",
    "1",
    "",
    None,
]
ASSET_REPLIES = [
    '{"exposure_asset": "Oil"}',
    '{"exposure_asset": "None"}',
    '{"exposure_asset": "DAX", "note": [1, 2]}',
    '{"exposure_asset": "EUR/USD"}',
    '{"exposure_asset": "Natural Gas"}',
    '{"exposure_asset": "N/A"}',
    '{"exposure_asset": ["Oil"]}',
    '{"exposure_asset": 40}',
    '{"exposure_asset": "VSTOXX"}',
    "{}",
    None,
]

HEADLINE_REPLIES = [
    (
        i,
        [*TEXTS[:14], "A text that never was in the feed"][i % 15],
        "large_model" if i % 4 == 3 else "small_model",
        RELEVANCE_REPLIES[i % (19 if i % 2 else 5)],
        ASSET_REPLIES[i % len(ASSET_REPLIES)],
        "timeout" if i % 7 == 0 else None,
        at(1 + i % 13 // 4),
    )
    for i in range(240)
]


def make_vector(*leading_values):
    return [*map(float, leading_values), *[0.0] * (32 - len(leading_values))]


BAD_VECTORS = [
    None,
    [],
    make_vector(),
    [1.0] * 16,
    make_vector(math.nan),
    make_vector(1, math.inf),
    [None, *make_vector(1)[:31]],
]

MEMBERS = [
    (ALPHA, "Northwind Trading Ltd", make_vector(1, 2)),
    (BETA, "Northwind Trading Ltd", make_vector(0, 0, 30)),
    (GAMMA, 'Gamma, "Brokers" & Söhne', make_vector()),
    (IDLE, "Idle Partners", make_vector(-1)),
]

POSITIONS = [
    (
        1,
        "Northwind Trading",
        ALPHA,
        "Crude Oil",
        "Long",
        Decimal("9999999999999999.99"),
    ),
    (
        2,
        "Northwind Tradng AG",
        ALPHA,
        "OIL",
        "short-vol",
        Decimal("9999999999999999.97"),
    ),
    (3, "NORTHWIND TRADING", BETA, "oil ", "Flat", Decimal("-5.25")),
    (4, None, BETA, "DAX", "Long Vol", None),
    (5, "  ", GAMMA, " dax", None, Decimal("0.00")),
    (6, "Blue River Mining", GAMMA, "EUR/USD", "Short", Decimal("7.00")),
    (7, "Unheard Of", GAMMA, "Gold", "Long", Decimal("-7.00")),
    (8, "Ltd", ALPHA, "€/$", "Long", Decimal("1.00")),
    (9, "Ltd", BETA, None, "Short", Decimal("2.00")),
    (10, "Gone", FORMER, "Wheat", "Long", Decimal("3.00")),
    (11, "Lower", ALPHA.lower(), "Oil", "Long", Decimal("4.00")),
    (12, "Line end", ALPHA + "\n", " ", "Long", Decimal("4.00")),
    (13, None, None, None, None, None),
    (14, "Northwind Trading", ALPHA, "European equities", "Long", Decimal("6.00")),
    (15, "Northwind Trading", None, "Oil", "Long", Decimal("8.00")),
    (16, "Idle Partnars", FORMER, "Oil", "Long", Decimal("9.00")),
]

NAMES = [
    "Northwind Trading Ltd",
    *(
        f"Northwind Trading {legal_form}"
        for legal_form in ("AG", "Inc.", "PLC", "GmbH", "SA", "Corp")
    ),
    "Northwind",
    "Northwind Trading Holdings",
    "Northwind Tradings",
    "Blue River Mining",
    "Black Rock Metals LLC",
    "Mining River Blue",
    "Société Générale du Nord",
    "Societe Generale du Nord",
    "Ёлка Холдинг",
    "𠮷田 商事",
    "Cold Plate",
    "Old Plate",
    "A",
    "A A",
    "International Company",
    " ".join(f"partner{i * 7919}" for i in range(120)),
    " ".join(f"partner{i * 7919}" for i in range(5, 125)),
    *(
        "abcdefghijklmnopqrstuvwxyz0123456789"[start : start + 24]
        for start in range(12)
    ),
    "Ltd",
    "---",
    "",
    None,
]

COMPANIES = [
    (
        (i * 37) % 101 - 20,
        name,
        BAD_VECTORS[i // 5 % 7] if i % 5 == 4 else make_vector(i % 3, 7, i % 4 * 5 + 1),
    )
    for i, name in enumerate(NAMES)
]
IDS = [company[0] for company in COMPANIES]

CHANGES = [
    (change_id, company_id, name, change_type, version, at(2))
    for change_id, company_id, name, change_type, version in [
        (9, IDS[10], "Green Valley Mining", "update_postimage", 7),
        (8, IDS[10], "Blue River Mining", "update_preimage", 9),
        (7, IDS[7], "Northwind", "delete", 4),
        (6, 500, "Newcomer", "insert", 2),
        (5, IDS[17], "Cold Plate AG", "update_postimage", 3),
        (4, IDS[18], None, "update_postimage", 3),
        (3, IDS[0], "Shouted", "INSERT", 3),
        (10, 501, "Never Was", "delete", 1),
        (11, IDS[11], "Black Rock Metals LLC", "delete", 2),
        (12, IDS[11], "Black Rock Metals LLC", "insert", 300_000),
        (13, IDS[11], "Black Rock Metals LLC", "update_postimage", 700_000),
        (14, 500, "Newcomer", "delete", 2),
        (15, IDS[1], "Before Time", "update_postimage", 0),
        (2, IDS[7], "Northwind Revived", "update_postimage", 3),
        (1, IDS[10], "Blue River Mining Inc", "update_postimage", 5),
    ]
]

EXTRACT = [
    *((company_id, name, at(3)) for company_id, name, _ in COMPANIES[4:]),
    (IDS[0], "NORTHWIND TRADING LTD", at(3)),
    (IDS[1], None, at(3)),
    (IDS[1], "", at(3)),
    (IDS[2], "Zed", at(3)),
    (IDS[2], None, at(4)),
    (600, None, at(3)),
    (601, "Fresh", at(3)),
    (None, "No Id", at(3)),
]

REQUESTED_NAMES = [
    "northwind trading corp ",
    "Northwind-Trading",
    "Northwind Tradng",
    "Northwind Trading International",
    "BRM",
    "brm, Inc.",
    "Blue River Mining",
    "Societé Generale du Nord",
    "Ёлка Холдинк",
    "𠮷田商事",
    "Bold Plate",
    "Old Plate",
    "Cold Plate",
    "a",
    "International Holdings",
    " ".join(f"partner{i * 7919}" for i in range(100)),
    "Zzyzx",
    "Ltd",
    "",
    None,
    "Northwind-Trading",
]

REQUESTS = [
    (
        i,
        name,
        at(5),
        BAD_VECTORS[i // 3] if i % 3 == 2 else make_vector(3, i % 2 + 1, 11),
    )
    for i, name in enumerate(REQUESTED_NAMES)
]


def make_decision_json(best_match="Northwind", score=4, justification="Same firm"):
    return json.dumps(
        {"best_match": best_match, "score": score, "justification": justification}
    )


DECISIONS = [
    make_decision_json(),
    make_decision_json("no_matching", 1, ""),
    make_decision_json("Ёлка Холдинг", 5, 'Says "so"'),
    make_decision_json("northwind"),
    make_decision_json(score="4"),
    make_decision_json(score=4.0),
    make_decision_json(score=True),
    make_decision_json(score=0),
    make_decision_json(score=-3),
    make_decision_json(score=2**40),
    make_decision_json(score=None),
    make_decision_json(best_match=7),
    make_decision_json(justification={"text": "nested"}),
    make_decision_json() + " Done.",
    make_decision_json()[:-1],
    f"[{make_decision_json()}]",
    None,
]
CANDIDATE_LISTS = [
    ["Northwind", None, "Ёлка Холдинг", "Blue River Mining", "Black Rock Metals LLC"],
    [
        "Ltd",
        "Northwind Trading Holdings",
        "Northwind Trading AG",
        "Northwind Trading Corp",
        "Northwind",
    ],
    [
        "International Company",
        "Old Plate",
        "Societe Generale du Nord",
        "BRM",
        "Northwind",
    ],
    [],
    None,
]

MATCH_REPLIES = [
    (
        i,
        i % 23 + 1,
        CANDIDATE_LISTS[i % len(CANDIDATE_LISTS)],
        DECISIONS[i % len(DECISIONS)],
        "search unavailable" if i % 11 == 0 else None,
        at(6 + i % 2),
    )
    for i in range(120)
]

MATCH_LABELS = [
    (
        i,
        i % 22,
        [*IDS, 999][i % 41],
        [1, 0, 1, None, 0, 7, 1][i % 7],
        at(i % 27 + 1, month=3),
    )
    for i in range(1000)
]

EXPOSURE_LINES = [
    "Member_Name,LEI,Exposure_Asset,Exposure_Type,Exposure_Value",
    f"Northwind,{ALPHA},Oil,Long,10.5",
    f"Northwind,{ALPHA},Oil,Long,10.5",
    f'"Gamma, ""Brokers""","{GAMMA}"," DAX","Short","-9999999999999999.99"',
    f"Gone,{FORMER},Oil,Long,007",
    f" ,{BETA},Gold,Flat,0",
    *(
        f"Amount,{ALPHA},Oil,Long,{amount}"
        for amount in ("1.", ".5", "1.234", "+1", " 1", "1e3", "٣", "1" * 17, "")
    ),
    f'"",{ALPHA},Oil,Long,1',
    f'Stray "quote",{ALPHA},Oil,Long,1',
    f'"Unclosed,{ALPHA},Oil,Long,1',
    f"Short,{ALPHA},Oil,Long",
    f"Long,{ALPHA},Oil,Long,1,",
    f"Two,{ALPHA},Oil,Long,1\nLines,{ALPHA},Oil,Long,1",
    "Headline,Relevant",
    "",
    "  ",
    "\t",
]
HEADLINE_LINES = [
    "\N{BOM}Oil with a byte order mark,1",
    "Headline,Relevant",
    '"Headline","Relevant"',
    "Oil rises,1",
    "Oil rises,1",
    '" DAX, ""again"" ","0"',
    "# not a comment,",
    ",",
    '"",""',
    '"""",1',
    "back\\slash \uffff \N{LINE SEPARATOR} \x00,0",
    '"' + 'long "" text, ' * 5000 + '",1',
    "No label",
    "Bad label,2",
    "Padded label, 1",
    '"Closed" early,1',
    "Carriage return,1\r",
    '"Quoted\nbreak",1',
]

UPLOAD_LINES = [
    (file_name, line_no, dataset, text)
    for file_name, dataset, texts in [
        ("desk a/b=c+d%20é.csv", "exposures", EXPOSURE_LINES),
        ("_hidden.csv", "exposures", EXPOSURE_LINES[:2]),
        ("007", "headlines", HEADLINE_LINES),
        ("", "headlines", HEADLINE_LINES[3:4]),
        ("prices.csv", "prices", ["", "a,1"]),
    ]
    for line_no, text in enumerate(texts, 1)
]

TABLES = {
    "asset_phrases": PHRASES,
    "news_headlines": HEADLINES
    + BURST_HEADLINES
    + HEADLINES[:20]
    + [HEADLINES[-1]] * 120,
    "headline_replies": HEADLINE_REPLIES[::-1] + HEADLINE_REPLIES[-40:],
    "clearing_members": MEMBERS,
    "member_exposures": POSITIONS + POSITIONS[::2],
    "upload_lines": UPLOAD_LINES,
    "company_names": COMPANIES,
    "company_changes": CHANGES + CHANGES[:4],
    "company_change_vectors": [
        (9, make_vector(0, 7, 1)),
        (8, make_vector(5)),
        (1, make_vector(6)),
        (5, make_vector()),
        (13, make_vector(1, 1)),
    ],
    "company_aliases": [
        (i, [IDS[13], IDS[7], None][i % 3], name)
        for i, name in enumerate(REQUESTED_NAMES)
    ],
    "company_extract": EXTRACT + EXTRACT[-3:],
    "master_entities": REQUESTS + REQUESTS[:6],
    "match_replies": MATCH_REPLIES + MATCH_REPLIES[:9],
    "match_labels": MATCH_LABELS,
}
