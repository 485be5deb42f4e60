"""Positions and names of the log wire format.

Lines are text fields separated by the control character \\x01.  A record's kind is
decided by its field count alone, after trailing separators are removed.  Positions
count from 0.
"""

SEP = "\x01"
MISSING = "-"

# Field count of each record kind.
N_SEARCH = 26
N_CLICK_A = 24
N_CLICK_B = 53
N_IMPRESSION = 34
N_DETAIL = 38

KIND_SEARCH = "search"
KIND_CLICK_A = "click_a"
KIND_CLICK_B = "click_b"
KIND_MALFORMED = "malformed"
KIND_IMPRESSION = "impression"

# Search line: search id, search time (epoch ms as text), JSON list of the ads shown.
SEARCH_SID = 5
SEARCH_STIME = 6
SEARCH_AD_LIST = 25
N_SEARCH_CARRIED = 25  # fields 0-24 are carried into every impression

# Click A line (own clicks): two payload fields and the slot key.
CLICK_A_PAYLOAD_1 = 10
CLICK_A_PAYLOAD_2 = 11
CLICK_A_SID = 12
CLICK_A_INFOID = 16
CLICK_A_POS = 20
CLICK_A_SLOT = 21

# Click B line (partner feed): item key and two payload fields.
CLICK_B_INFOID = 18
CLICK_B_SID = 22
CLICK_B_PAYLOAD_1 = 28
CLICK_B_PAYLOAD_2 = 51

# The nine keys every ad object in a search's list must hold, in wire order.
AD_KEYS = ("adtype", "aduserid", "subid", "infoid", "bid", "price", "q", "pos", "slot")

# Positions of the ad values inside an impression / detail line.
IMP_AD_OFFSET = N_SEARCH_CARRIED
DETAIL_ADUSERID = IMP_AD_OFFSET + AD_KEYS.index("aduserid")  # 26
DETAIL_PRICE = IMP_AD_OFFSET + AD_KEYS.index("price")  # 30

# Reasons a line is rejected.
REASON_FIELD_COUNT = "field_count"
REASON_BAD_JSON = "bad_json"
REASON_MISSING_AD_KEY = "missing_ad_key"
