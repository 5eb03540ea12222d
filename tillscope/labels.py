"""Domain constants: column names, category labels and display texts.

Labels are compared exactly (case and blanks significant), as they are
spelled in the panels' workbooks.
"""

# Required first-sheet column names, in reporting order.
REQUIRED_COLUMNS = (
    "tahun",
    "bulan",
    "kategori",
    "subkategori",
    "klasifikasi",
    "total_expenditure",
    "total_quantity",
)

# Subcategory that lies outside the panel's scope and is removed on landing.
EXCLUDED_SUBCATEGORIES = ("Alat Musik",)

# Fact spelling of the food, drink and tobacco category.
FOOD_CATEGORY = "Makanan, minuman dan tembakau"

# Fact spellings of the five non-food categories (a list, not a complement).
NON_FOOD_CATEGORIES = (
    "Barang Budaya dan Rekreasi",
    "Barang Lainnya",
    "Peralatan Informasi dan Komunikasi",
    "Perlengkapan Rumah Tangga Lainnya",
    "Suku Cadang dan Aksesoris",
)

ALL_CATEGORIES = (FOOD_CATEGORY,) + NON_FOOD_CATEGORIES

# Outlet classifications: the primary class and the other reported class.
PRIMARY_CLASS = "SPE"
OTHER_CLASS = "Non-SPE"

# Sheet routing: lower-cased sheet names of the turnover and benchmark sheets.
TURNOVER_SHEET = "riil"
BENCHMARK_SHEET = "ipr"

# Zero-based header row and label-column header text of each wide sheet.
TURNOVER_HEADER_ROW = 2
BENCHMARK_HEADER_ROW = 0
TURNOVER_LABEL_HEADER = "Periode"
BENCHMARK_LABEL_HEADER = "Indeks Penjualan Riil"

DEFAULT_BASE_YEAR = 2022

# Display names of the two index series in the stacked comparison.
SALES_INDEX_LABEL = "Scanner Index"
BENCHMARK_INDEX_LABEL = "IPR Index"

# Correlation strength bands, strongest first: (lower bound, label).
# Very strong, strong, moderate, weak; everything else is very weak.
STRENGTH_BANDS = (
    (0.8, "Sangat Kuat"),
    (0.6, "Kuat"),
    (0.4, "Sedang"),
    (0.2, "Lemah"),
)
WEAKEST_BAND = "Sangat Lemah"
