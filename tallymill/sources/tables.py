"""Source tables for the queries, each stored as ``NAME.parquet`` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession

FILE_LINES_SCHEMA = "file_name string, line_no int, line_text string"

SCHEMAS = {
    "sales_orders": (
        "order_id bigint, product_id bigint, seller_id bigint, sale_date date, "
        "num_pieces_sold int, bill_raw_text string"
    ),
    "products": "product_id bigint, product_name string, price int",
    "sellers": "seller_id bigint, seller_name string, daily_target int",
    "product_changes": (
        "change_id bigint, batch_no int, op string, product_id bigint, product_name string, "
        "price int, changed_at timestamp"
    ),
    "cdn_log_lines": FILE_LINES_SCHEMA,
    "feed_lines": FILE_LINES_SCHEMA,
    "temperatures": "id bigint, station_id bigint, record_date string, temperature int",
    "item_purchases": "item string, purchases int, category string",
    "student_marks": "stud_id bigint, sub_id string, marks int",
    "regional_sales": "sale_date string, region string, product string, sales_amount int",
    "employees": "id bigint, employee_name string, salary int, department_id bigint",
    "departments": "id bigint, department_name string",
}


def table_location(data_dir: str, name: str) -> str:
    """Return the table's path under ``data_dir``, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as Parquet to a new location and return a DataFrame that reads it back."""
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
