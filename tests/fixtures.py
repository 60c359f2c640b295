"""Small hand-made tick and bar inputs with their expected bars (invented values)."""

# One series; unordered lines, both bucket edges, an empty bucket, a repeated
# line and an input volume that must be ignored.
ONE_SERIES_CSV = [
    "20200102 170459999,1.1215,1.1213,7",
    "20200102 170000000,1.121,1.1208,0",
    "20200102 170130250,1.123,1.1228,3",
    "20200102 170245500,1.119,1.1188,0",
    "20200102 170500000,1.122,1.1218,100",
    "20200102 171501000,1.125,1.1248,0",
    "20200102 171501000,1.125,1.1248,0",
    "20200102 171959001,1.124,1.1238,0",
]
ONE_SERIES_BARS = [
    ("2020-01-02 17:00:00", 1.121, 1.123, 1.119, 1.1215, 4),
    ("2020-01-02 17:05:00", 1.122, 1.122, 1.122, 1.122, 1),
    ("2020-01-02 17:15:00", 1.125, 1.125, 1.124, 1.124, 3),
]

TWO_INSTRUMENTS_CSV = [
    "20200102 170000000,1.121,1.1208,0,EURUSD",
    "20200102 170001000,108.55,108.53,0,USDJPY",
    "20200102 170200000,1.1225,1.1223,0,EURUSD",
    "20200102 170300000,108.5,108.48,0,USDJPY",
    "20200102 170400000,1.1205,1.1203,0,EURUSD",
    "20200102 170600000,108.6,108.58,0,USDJPY",
]
TWO_INSTRUMENTS_BARS = [
    ("2020-01-02 17:00:00", 1.121, 1.1225, 1.1205, 1.1205, 3, "EURUSD"),
    ("2020-01-02 17:00:00", 108.55, 108.55, 108.5, 108.5, 2, "USDJPY"),
    ("2020-01-02 17:05:00", 108.6, 108.6, 108.6, 108.6, 1, "USDJPY"),
]

# Quoted numbers, free key order, an extra nested key, fractions of several lengths.
JSON_LINES = [
    '{"timestamp": "20200102 1700001", "ask": 1.5, "bid": 1.4, "volume": 0}',
    '{"volume": "2", "bid": "1.6", "ask": "1.7", "timestamp": "20200102 170000099999"}',
    '{"timestamp": "20200102 170100000", "ask": 2, "bid": 1.9, "volume": 5, "venue": {"id": 1}}',
]
JSON_BARS = [("2020-01-02 17:00:00", 1.7, 2.0, 1.5, 2.0, 3)]

# Equal times: the first line wins at both ends.
TIED_CSV = [
    "20200102 170000000,10.0,9.0,0",
    "20200102 170000000,11.0,9.0,0",
    "20200102 170100000,12.0,9.0,0",
    "20200102 170100000,13.0,9.0,0",
]
TIED_BARS = [("2020-01-02 17:00:00", 10.0, 13.0, 10.0, 12.0, 4)]

# Deliberately broken lines, made up for the test: each must fail a strict job,
# paired with the reason the check names.
BAD_CSV_LINES = [
    ("20200102 170000000,1.1,1.0", "field_count"),
    ("20200102 170000000,1.1,1.0,0,x", "field_count"),
    ("", "field_count"),
    ("timestamp,ask,bid,volume", "timestamp"),
    ("20200230 170000000,1.1,1.0,0", "timestamp"),
    ("20200102 170059,1.1,1.0,0", "timestamp"),
    ("20200102  1700001,1.1,1.0,0", "timestamp"),
    ("20200102 170000000,,1.0,0", "ask"),
    ("20200102 170000000,1.1,zz,0", "bid"),
    ('20200102 170000000,"1.1",1.0,0', "ask"),
    ("20200102 170000000,1.0.5,1.0,0", "ask"),
    ("20200102 170000000,1.1,N/A,0", "bid"),
    ("20200102 170000000,1.1,1.0,", "volume"),
]
BAD_JSON_LINES = [
    ('{"timestamp":', "not_json"),
    ("", "not_json"),
    ("[1, 2]", "not_json"),
    ('{"timestamp": "20200102 170000000", "ask": 1.1, "bid": 1.0}', "volume"),
    ('{"timestamp": "20200102 170000000", "ask": null, "bid": 1.0, "volume": 0}', "ask"),
    ('{"timestamp": "20200102 170000000", "ask": "", "bid": 1.0, "volume": 0}', "ask"),
    ('{"timestamp": "20200102 170000000", "ask": "1,08", "bid": 1.0, "volume": 0}', "ask"),
    ('{"timestamp": "2020-01-02T17:00:00Z", "ask": 1.1, "bid": 1.0, "volume": 0}', "timestamp"),
    ('{"timestamp": "20200230 170000000", "ask": 1.1, "bid": 1.0, "volume": 0}', "timestamp"),
    ('{"timestamp": "20200102 170000000", "ask": true, "bid": 1.0, "volume": 0}', "ask"),
    ('{"timestamp": "20200102 170000000", "ask": NaN, "bid": 1.0, "volume": 0}', "not_json"),
    ("{'timestamp': '20200102 170000000', 'ask': 1.1, 'bid': 1.0, 'volume': 0}", "not_json"),
    ('{"timestamp": "20200102 170000000", "ask": 1.1, "bid": 1.0, "volume": 0} trailing', "not_json"),
]
