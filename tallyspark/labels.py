"""Thai literals that appear as data values in tally sheets, file names and forms.

These strings must match the data exactly; code elsewhere refers to them by
the English names defined here.
"""

# Ballot types.
PARTY_LIST = "แบบบัญชีรายชื่อ"
CONSTITUENCY = "แบบแบ่งเขต"
BALLOT_TYPES = (PARTY_LIST, CONSTITUENCY)

# Sheet kinds (last part of a sheet file name).
CHECK = "check"
SCORES = "ผลคะแนน"
SHEET_KINDS = (CHECK, SCORES)

# Stored location types.
DOMESTIC = "ในเขต"
OUTSIDE = "นอกเขตและนอกราชอาณาจักร"
# File-name token that marks an out-of-area ballot set.
OUTSIDE_MARK = "ล่วงหน้านอกเขตและนอกราชอาณาจักร"

# "Party", a prefix of party names.
PARTY_WORD = "พรรค"

# Default election year (Buddhist era) given to locations parsed from file names.
DEFAULT_YEAR = "2566"

# File-name prefixes removed from each field, in the order they are removed.
PROVINCE_PREFIXES = ("จังหวัด",)
AREA_PREFIXES = ("เขตเลือกตั้งที่", "เขตเลือกตั้ง", "เขต")
DISTRICT_PREFIXES = ("อำเภอ",)
SUBDISTRICT_PREFIXES = ("ตำบล",)
UNIT_PREFIXES = ("หน่วยที่",)
OUTSIDE_UNIT_PREFIXES = ("ชุดที่",)

# CSV headers of the three sheet layouts.
CHECK_LABEL_COL = "รายการ"
CHECK_VALUE_COL = "ตัวเลข"
NUMBER_COL = "หมายเลข"
PARTY_NAME_COL = "ชื่อพรรค"
CANDIDATE_NAME_COL = "ชื่อผู้สมัคร"
PARTY_COL = "พรรค"
SCORE_COL = "คะแนน"

CHECK_HEADER = (CHECK_LABEL_COL, CHECK_VALUE_COL)
PARTY_LIST_HEADER = (NUMBER_COL, PARTY_NAME_COL, SCORE_COL)
CONSTITUENCY_HEADER = (NUMBER_COL, CANDIDATE_NAME_COL, PARTY_COL, SCORE_COL)

# The eight ballot-accounting items of a CHECK sheet, in form order, each
# with the labels accepted for it (tried left to right).
CHECK_ITEMS = (
    ("eligible", ("จำนวนผู้มีสิทธิเลือกตั้งตามบัญชีรายชื่อผู้มีสิทธิเลือกตั้ง", "จำนวนผู้มีสิทธิเลือกตั้ง")),
    ("showed", ("จำนวนผู้มีสิทธิเลือกตั้งที่มาแสดงตน", "จำนวนผู้มาแสดงตน")),
    ("allocated", ("บัตรเลือกตั้งที่ได้รับจัดสรร",)),
    ("used", ("บัตรเลือกตั้งที่ใช้",)),
    ("valid", ("บัตรดี",)),
    ("invalid", ("บัตรเสีย",)),
    ("blank", ("บัตรที่ไม่เลือกบัญชีรายชื่อของพรรคการเมืองใด", "บัตรที่ไม่เลือกผู้สมัครผู้ใด", "บัตรไม่เลือกใคร")),
    ("remaining", ("บัตรเลือกตั้งที่เหลือ", "บัตรเหลือ")),
)
CHECK_ITEM_NAMES = tuple(name for name, _ in CHECK_ITEMS)

# Labels of the ballot composition chart.
COMPOSITION_LABELS = (("บัตรดี", "valid_ballots"), ("บัตรเสีย", "invalid_ballots"), ("ไม่ลงคะแนน", "blank_ballots"))

# Ballot surplus texts: over, short, exact.
SURPLUS_OVER = "เกิน"
SURPLUS_SHORT = "ขาด"
SURPLUS_EXACT = "พอดี"

# Thai digits ๐-๙ and their ASCII equivalents.
THAI_DIGITS = "๐๑๒๓๔๕๖๗๘๙"
ASCII_DIGITS = "0123456789"

# Words meaning zero as OCR may read them in a score cell.
ZERO_WORDS = ("ศูนย์", "ศูนธ์")

# Literal OCR spelling fixes for number words, applied in this order.
NUMBER_WORD_FIXES = (
    ("ศูนธ์", "ศูนย์"),
    ("ศูนธ", "ศูนย์"),
    ("หมึ่ง", "หมื่น"),
    ("เจ็ดร้อยห้าสิบเจ็ค", "เจ็ดร้อยห้าสิบเจ็ด"),
)

# Thai number words.
DIGIT_WORDS = ("ศูนย์", "หนึ่ง", "สอง", "สาม", "สี่", "ห้า", "หก", "เจ็ด", "แปด", "เก้า")
# Place words for 10, 100, 1,000, 10,000 and 100,000; MILLION multiplies what precedes it.
PLACE_WORDS = (("สิบ", 10), ("ร้อย", 100), ("พัน", 1000), ("หมื่น", 10000), ("แสน", 100000))
MILLION_WORD = "ล้าน"
TWENTY_WORD = "ยี่สิบ"
# A final "one" after a higher place.
FINAL_ONE_WORD = "เอ็ด"
# Prefix of negative numbers.
MINUS_WORD = "ลบ"

# Map marker colours (RGBA).
COLOR_OVER = (0, 170, 0, 180)
COLOR_SHORT = (220, 30, 30, 180)
COLOR_EXACT = (128, 128, 128, 160)
COLOR_INVALID_RATE = (255, 0, 0, 160)
COLOR_RATE = (0, 128, 255, 160)

# Prefix of an inline JPEG icon.
JPEG_DATA_URI_PREFIX = "data:image/jpeg;base64,"
ICON_SIZE = 128
