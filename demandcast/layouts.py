"""Column names and formats for input and output data.

Internally, transactions always have the columns ``store_id, product_id, day, qty`` and weekly
panels have ``week, store_id, product_id, qty``. External schemas are mapped at the I/O boundary.
"""

# A series is one product in one store.
SERIES_KEY = ("store_id", "product_id")

# Separates store and product in the ``id`` column of long-format data.
ID_SEPARATOR = "|"

# Source columns for each field, in priority order. A file's first match is used for all its rows.
TRANSACTION_COLUMNS = {
    "store_id": ("internal_store_id",),
    "product_id": ("internal_product_id",),
    "day": ("transaction_date", "reference_date"),
    "qty": ("quantity",),
}
STORE_ID_COLUMNS = ("pdv",)
STORE_ATTRIBUTES = {
    "store_category": ("categoria_pdv",),
    "premise": ("premise",),
    "zipcode": ("zipcode",),
}
PRODUCT_ID_COLUMNS = ("produto", "product_id", "sku", "id_produto", "id_sku")
PRODUCT_ATTRIBUTES = {
    "category": (
        "categoria",
        "categoria_produto",
        "categoria_produto_1",
        "departamento",
        "categoria1",
        "subcategoria",
        "subcategory",
        "category",
        "department",
    ),
}

# Columns that identify a file with product ids as sales data rather than a product catalogue.
SALES_MARKER_COLUMNS = ("data", "quantidade", "qtd", "qtd_vendida")

# Column aliases for each field in forecast tables from other tools.
FORECAST_SYNONYMS = {
    "store_id": ("pdv", "pdv_id", "store", "store_id"),
    "product_id": ("produto", "sku", "sku_id", "produto_id", "product", "product_id"),
    "week": ("week", "date", "dt", "ds", "semana"),
    "yhat": (
        "pred",
        "prediction",
        "forecast",
        "y_pred",
        "yhat_prophet",
        "yhat_baseline",
        "ens_pred",
        "yhat_ensemble",
        "yhat",
    ),
}

# Source columns for submission values, in priority order.
PREDICTION_COLUMNS = ("ma4", "yhat")
QUANTITY_COLUMNS = ("quantidade", "qty", "y")

# Submission files: week, store, product and whole units. The week is a date or a 1-based step.
SUBMISSION_SEPARATOR = ";"
DATED_HEADER = ("Semana", "PDV", "Produto", "Quantidade")
INDEXED_HEADER = ("semana", "pdv", "produto", "quantidade")

# Schemas of the feeds that can be read as streams.
FEED_SCHEMAS = {
    "raw_transactions": (
        "internal_store_id string, internal_product_id string, transaction_date string, "
        "quantity string, loaded_at timestamp_ntz"
    ),
    "long_series": "ds timestamp_ntz, id string, y double",
    "raw_stores": "row_no bigint, pdv string, categoria_pdv string, premise string, zipcode string",
}
