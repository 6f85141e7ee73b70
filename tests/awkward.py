"""Source tables built from edge-case values. All texts, IDs and malformed files are synthetic."""

import json
import random
from datetime import datetime, timedelta

NAN = float("nan")
DAY = 86_400
NEW_YEAR_2023 = 1_672_531_200

ASINS = (
    ["HOT"] * 14
    + [f"P{n}" for n in range(20)]
    + ["", " P1", "p1", "007", "é", "😀", "\uffee"]
)
BRANDS = [
    "Acme",
    "Acme",
    "acme",
    " Acme",
    "Zed",
    "Zed",
    "Éclair",
    "Unknown",
    "unknown",
    "",
    None,
]
PRICES = [
    *[
        "9.99",
        "19.995",
        "49.99",
        "50",
        "50.",
        "150.00",
        "150.01",
        "0",
        "4.1",
        "4.35",
        "1249",
    ],
    *[
        ".75",
        "-1",
        "+3",
        "1.2e2",
        " 7.5",
        "8 ",
        "5\n",
        "$5",
        "1,249.00",
        "N/A",
        "",
        "NaN",
    ],
    *["Infinity", "5d", "٣", None],
]
CATEGORIES = [
    *["[['E', 'Audio', 'Cases']]", "[['E', 'Video', 'Cases']]", "[['E']]"] * 3,
    "[['E', 'Audio'], ['E', 'Audio'], ['Office']]",
    """[['E', "Kids' Toys", 'a], [b']]""",
    '[["E", "Caf\\u00e9", " padded ", ""]]',
    " [ [ 'E' , null , 'After gap' ] , [ null ] , [ ] ] ",
    "[['a > b', 'c'], ['a', 'b > c']]",
    *[
        "[['E', None]]",
        "[['Caf\\xe9']]",
        "['E', 'Flat']",
        "[['E'], null]",
        "[['E', 'Cut",
    ],
    *[
        "[['E', 7]]",
        "[['E']] tail",
        "[['E',]]",
        "[[['E']]]",
        "[]",
        "[[]]",
        "{}",
        "null",
        "",
        None,
    ],
]
PHRASES = [
    *[
        "good",
        "GOOD!",
        "not good",
        "not not good",
        "no, good",
        "bad.",
        "not bad",
        "no no no bad",
    ],
    *[
        "the battery died",
        "The button broke;",
        "refund",
        "Charging",
        "ÉNORME",
        "enorme",
        "meh",
    ],
    *[
        "don't",
        "not_good",
        "knot good",
        "nothing",
        "½ 42",
        "e\u0301",
        "箱は青い。",
        "👍",
        "\xa0",
    ],
    *["a\nb", "a\r\nb", "\t", '"quoted"', "back\\slash", "a,b", "  ", "<br/>"],
]
TEXTS = [
    None,
    "",
    " ",
    "null",
    "\\N",
    "...",
    "good",
    "bad",
    "x" * 500,
    "😀" * 501,
    "so bad " * 5000,
]
STARS = (
    [5.0] * 6
    + [1.0] * 5
    + [2.0, 3.0, 4.0, 1.5, 2.5, 4.1, 4.35, 0.0, 10.0, -1.005, NAN, None]
)
HELPFUL = [
    *[[0, votes] for votes in (0, 0, 1, 2, 3, 10, 37, -2, 2**31 - 2)],
    *[None, [], [3], [1, None], [None, 4], [1, 2, 3], [0, 2**31]],
]
TIMES = [
    *[
        NEW_YEAR_2023 + days * DAY
        for days in (-800, -400, -70, -40, -6, -3, 0, 1, 6, 7, 45)
    ]
    * 2,
    *[
        NEW_YEAR_2023 - 1,
        0,
        -1,
        -40_000_000_000,
        253_402_300_799,
        253_402_300_800,
        -(2**63),
        None,
    ],
]
LOADS = [
    *[
        datetime(2021, 5, 1),
        datetime(2022, 12, 31, 23, 59, 59),
        datetime(2023, 1, 1),
        None,
    ],
    *[datetime(2023, 1, 8), datetime(2023, 1, 8) + timedelta(microseconds=1)],
]
ANSWERS = [
    "TRUE",
    "TRUE",
    "FALSE",
    "true",
    "False",
    " TRUE ",
    "\tTRUE",
    "maybe",
    "",
    None,
]
ASIN_LISTS = [
    *[
        "HOT",
        "HOT,HOT",
        "HOT,P1",
        "P1, P2,",
        "P3,P4,P5",
        "P5,X1",
        "X1,X2",
        "X2,BARE2",
        "p1",
    ],
    *["P6,BARE1", "P7,BARE1", "BARE3,X9", "😀,\uffee,é", "007", "", ",", " ", None],
]
WEIGHTS = {
    **{
        "good": 900_000,
        "not_good": -700_000,
        "bad": -900_000,
        "not_bad": 400_000,
        "meh": 0,
    },
    **{"died": -1_500_000, "broke": -1_200_000, "énorme": -400_000, "½": 5, "t": -1},
    **{"not": -9_000_000, "Refund": -9_000_000, "": 9_000_000, ".": 9_000_000},
}

JSON_LINES = [
    '{"asin": "HOT", "reviewText": " a\\n\\"b\\" \\u00e9\\\\ ", "overall":4, "helpful":[1,null]}',
    '{"asin": "HOT", "reviewText": "same", "overall": 5.0, "helpful": [0, 1]}',
    '{"asin": "HOT", "reviewText": "same", "overall": 2.0}',
    '{"asin": "HOT", "reviewText": "same", "overall": 2.0, "helpful": [0, 9]}\r',
    '{"asin": 7, "reviewerID": true, "summary": [1,{"a":"}"}], "reviewText": "", "overall": 1e0}',
    '{"asin": "P1", "reviewText": "bad", "overall": 1, "helpful": [1,"x",3], "unixReviewTime": 5}',
    '{"asin": "P1", "overall": "5", "helpful": "2 of 3", "unixReviewTime": 1.5}',
    '{"asin": "P1", "overall": "NaN", "helpful": [1.0], "unixReviewTime": 9223372036854775808}',
    '{"asin": "P1", "overall": true, "helpful": {"asin": "inner"}, "unixReviewTime": ""}',
    '{"ASIN": "P1", "asin": null, "overall": null, "style": {"k": 1, "k": 2}, "": false}',
    '{"asin": 1, "asin": "P2", "_rejected": "a key like any other", "t": "true"}',
    '{"ends in:": "ends in: ", "a":"[1]", "b" : "\\u0035", "c": "\\"", "d": "-", "e": -1e999}',
    *[
        " {} ",
        "",
        "  ",
        "\t\r",
        "null",
        "42",
        '"text"',
        '[{"asin": "P1"}]',
        "<p>timed out</p>",
    ],
    *[
        '{"asin": "P"} tail',
        '{"asin": "P"}{"asin": "Q"}',
        '{"asin": "P"}]',
        '{"asin": "P"},0]',
    ],
    *['{"asin": "P1", "overall": 5', '{"asin": "P', "{'asin': 'P1'}"],
    *['{"overall": NaN}', '{"a": 1,}'],
]
FILES = [
    ("odd.json", "reviews", "\n".join(JSON_LINES)),
    ("only bad + 100%.json", "reviews", "nope\n"),
    ("empty.json", "reviews", ""),
    ("blank.json", "reviews", " \n\n"),
    ("unreadable.json", "reviews", None),
    ("partial.json.tmp", "reviews", '{"asin": "P1"}\n'),
    ("upper.JSON", "reviews", '{"asin": "P1"}\n'),
    ("stray.json", None, '{"stray": 1}\n'),
    (
        "unix.csv",
        "products",
        "\nasin,title,brand,price,categories,description,rank,lot,ratio,day,flag,void\n"
        'HOT,"A, ""B""",Acme,9.99,"[[\'E\', ""Kids\' Toys""]]","one\n\ntwo\r\n",'
        "+7,1,1,2020-02-29,TRUE\n\n"
        'HOT, spaced ,Acme,10,,C:\\dir\\,-2147483648,2147483648,.5e3,2021-01-01,false,"",surplus\n'
        '007,"",""""\n  \n,\n#P1,"""quoted""",Zed',
    ),
    (
        "windows.csv",
        "products",
        'price,"brand",asin,day\r\n200,Zed,P1,2021-02-29\r\n\r\n,Zed,P1\r\n60,"Li\r\nne","HOT"\r\n',
    ),
    ("header.csv", "products", "asin,lonely\n"),
    ("blank.csv", "products", " \r\n\n"),
    ("unreadable.csv", "products", None),
    ("note.txt", "products", "asin\nP1\n"),
    (
        "answers.csv",
        "recommendations",
        'reviews.doRecommend,x,asins\nTRUE,1,"HOT, P1,,HOT,"\n,2,P1\n FALSE,3,P1\nTRUE,4,\nTRUE\n',
    ),
    ("no answers.csv", "recommendations", "asins\nHOT\n"),
    ("stray.csv", None, "a\n99999999999999999999\n"),
]


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    choice = rng.choice

    def generate_text() -> str | None:
        phrases = " ".join(rng.choices(PHRASES, k=rng.randint(1, 6)))
        return choice(TEXTS) if rng.random() < 0.15 else phrases

    reviews = [
        {
            "review_id": review_id,
            "asin": choice([*ASINS, "UNLISTED", "BARE1", None]),
            "reviewer_id": choice([None, "", *[f"U{n}" for n in range(49)]]),
            "review_text": generate_text(),
            "summary": choice([None, *map(str, range(50))]),
            "overall": choice(STARS),
            "helpful": choice(HELPFUL),
            "unix_review_time": choice(TIMES),
            "loaded_at": choice(LOADS),
        }
        for review_id in rng.sample(range(-500, 5000), 1500)
    ]
    # These ratings average 4.495, which only rounds to 4.5 with exact arithmetic.
    reviews += [
        {
            "review_id": 6000 + n,
            "asin": "BARE4",
            "overall": rating,
            "unix_review_time": NEW_YEAR_2023,
        }
        for n, rating in enumerate([4.1, 4.89])
    ]
    listings = [
        (choice([*ASINS, "UNREVIEWED", None]), choice(BRANDS)) for _ in range(90)
    ]
    listings += [
        ("BARE1", None),
        ("BARE2", "Unknown"),
        ("BARE3", None),
        ("BARE4", None),
    ]
    products = [
        {
            "product_row_id": row_id,
            "asin": asin,
            "brand": brand,
            "price": PRICES[index % len(PRICES)],
            "categories": CATEGORIES[index % len(CATEGORIES)],
            "loaded_at": choice(LOADS),
        }
        for index, (row_id, (asin, brand)) in enumerate(
            zip(rng.sample(range(999), 99), listings)
        )
    ]
    well_formed_records = [
        {
            "asin": choice(ASINS),
            "reviewText": generate_text(),
            "overall": choice([1, 5]),
        }
        for _ in range(60)
    ]
    files = [
        *FILES,
        ("plain.json", "reviews", "\n".join(map(json.dumps, well_formed_records))),
    ]
    return {
        "reviews": reviews,
        "products": products,
        "recommendations": [
            {"asins": ids, "do_recommend": choice(ANSWERS)} for ids in ASIN_LISTS * 6
        ],
        "source_files": [
            dict(zip(["file_name", "dataset", "content"], file)) for file in files
        ],
        "sentiment_lexicon": [
            {"feature": key, "weight": value} for key, value in WEIGHTS.items()
        ],
    }
