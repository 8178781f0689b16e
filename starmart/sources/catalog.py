"""File names, declared schemas and readers for the operational tables."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starmart.runtime import filesystem
from starmart.runtime.parallel import parallel_map


class TableSpec(NamedTuple):
    file: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(", ")]


# Column order matters: it determines the order in which a dimension looks up its parents.
SOURCE_TABLES = {
    "OrderDetail": TableSpec(
        "src_order_detail",
        "Id bigint, OrderId bigint, ProductId bigint, UnitPrice decimal(12,2), Quantity int, "
        "Discount decimal(4,2)",
    ),
    "Order": TableSpec(
        "src_order",
        "Id bigint, CustomerId bigint, EmployeeId bigint, OrderDate string, RequiredDate string, "
        "ShippedDate string, ShipVia bigint, Freight decimal(12,2), ShipRegion string, "
        "ShipCountry string",
    ),
    "Product": TableSpec(
        "src_product",
        "Id bigint, ProductName string, SupplierId bigint, UnitPrice decimal(12,2), "
        "UnitsInStock int, UnitsOnOrder int, ReorderLevel int",
    ),
    "Customer": TableSpec(
        "src_customer", "Id bigint, CompanyName string, Address string, Phone string"
    ),
    "Supplier": TableSpec("src_supplier", "Id bigint, CompanyName string, City string"),
    "Employee": TableSpec(
        "src_employee",
        "Id bigint, LastName string, FirstName string, ReportsTo bigint, Notes string",
    ),
    "Shipper": TableSpec("src_shipper", "Id bigint, CompanyName string, Depot string"),
    "CustomerDemographic": TableSpec(
        "src_customer_demographic", "Id string, Description string"
    ),
    "CustomerSegment": TableSpec(
        "src_customer_segment", "Id bigint, CustomerId bigint, CustomerTypeId string"
    ),
}

_SNAPSHOT_COLUMNS = "LoadNo int, LoadedAt timestamp_ntz"

# Inputs outside the operational database: its historical snapshots and the country lookup table.
AUXILIARY_TABLES = {
    "OrderSnapshots": TableSpec(
        "order_snapshots", f"{SOURCE_TABLES['Order'].schema}, {_SNAPSHOT_COLUMNS}"
    ),
    "ProductSnapshots": TableSpec(
        "product_snapshots", f"{SOURCE_TABLES['Product'].schema}, {_SNAPSHOT_COLUMNS}"
    ),
    "CountryCodes": TableSpec(
        "country_codes", "Ordinal bigint, Alpha3 string, CountryName string"
    ),
}

TABLES = SOURCE_TABLES | AUXILIARY_TABLES


@dataclass(frozen=True)
class SourceFolder:
    """A folder that stores each table as ``<file>.parquet``, either a file or a directory."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{TABLES[table].file}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        """Read a table with its declared schema. Fails if it is missing."""
        return self.spark.read.schema(TABLES[table].schema).parquet(self.path(table))

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Read the given tables, keyed by name. Defaults to all operational tables."""
        return {name: self[name] for name in names or SOURCE_TABLES}

    def as_stored(self, table: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self.spark.read.parquet(self.path(table))

    def verified(self, table: str) -> DataFrame:
        """Read a table after validating that its files contain all declared columns.

        Missing Parquet columns are read as nulls, which a load would silently fill in.
        """
        actual = {name.lower() for name in self.as_stored(table).columns}
        if missing := [
            f"{table}.{c}" for c in TABLES[table].columns if c.lower() not in actual
        ]:
            raise ValueError(f"The source in {self.folder} lacks {', '.join(missing)}")
        return self[table]

    def verified_tables(self) -> dict[str, DataFrame]:
        """Read all operational tables, validating each with ``verified``."""
        return dict(
            zip(SOURCE_TABLES, parallel_map(self.spark, self.verified, SOURCE_TABLES))
        )

    def stream(self, table: str, max_files_per_trigger: int = 1000) -> DataFrame:
        """Read a table as a file stream, validating its columns if any files already exist."""
        reader = self.spark.readStream.schema(TABLES[table].schema)
        path = self.path(table)
        if self[table].inputFiles():
            self.verified(table)
        if not filesystem.is_folder(self.spark, path):
            # A file stream requires a directory or a glob, so match a single file with a glob.
            path = (
                f"{filesystem.escape_glob(path.removesuffix('.parquet'))}.{{parquet}}"
            )
        return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a source folder, in the order given."""
    return list(SourceFolder(spark, folder).tables(*names).values())
