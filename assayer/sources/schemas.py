"""Declared schemas of the parcel roll, the sales and the seven code lookups.

Reading under a declared schema avoids inference passes and makes a changed file an error
instead of a silent cast.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Columns of the parcel roll, in file order, with their types.
PROPERTY_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("parcelid", "bigint"),
    ("airconditioningtypeid", "double"),
    ("architecturalstyletypeid", "double"),
    ("bathroomcnt", "double"),
    ("bedroomcnt", "double"),
    ("buildingclasstypeid", "double"),
    ("calculatedbathnbr", "double"),
    ("calculatedfinishedsquarefeet", "double"),
    ("finishedsquarefeet12", "double"),
    ("fips", "double"),
    ("fireplacecnt", "double"),
    ("fullbathcnt", "double"),
    ("garagecarcnt", "double"),
    ("heatingorsystemtypeid", "double"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("lotsizesquarefeet", "double"),
    ("numberofstories", "double"),
    ("poolcnt", "double"),
    ("propertycountylandusecode", "string"),
    ("propertylandusetypeid", "double"),
    ("propertyzoningdesc", "string"),
    ("rawcensustractandblock", "double"),
    ("regionidcity", "double"),
    ("regionidcounty", "double"),
    ("regionidzip", "double"),
    ("roomcnt", "double"),
    ("storytypeid", "double"),
    ("typeconstructiontypeid", "double"),
    ("unitcnt", "double"),
    ("yearbuilt", "double"),
    ("structuretaxvaluedollarcnt", "double"),
    ("taxvaluedollarcnt", "double"),
    ("assessmentyear", "double"),
    ("landtaxvaluedollarcnt", "double"),
    ("taxamount", "double"),
    ("taxdelinquencyflag", "string"),
    ("censustractandblock", "double"),
]

# Columns of the sales table, in file order.
PREDICTION_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("parcelid", "bigint"),
    ("logerror", "double"),
    ("transactiondate", "string"),
]

# The seven code lookups: table name -> (code column, description column).
LOOKUPS: dict[str, tuple[str, str]] = {
    "airconditioningtype": ("airconditioningtypeid", "airconditioningdesc"),
    "architecturalstyletype": ("architecturalstyletypeid", "architecturalstyledesc"),
    "buildingclasstype": ("buildingclasstypeid", "buildingclassdesc"),
    "heatingorsystemtype": ("heatingorsystemtypeid", "heatingorsystemdesc"),
    "propertylandusetype": ("propertylandusetypeid", "propertylandusedesc"),
    "storytype": ("storytypeid", "storydesc"),
    "typeconstructiontype": ("typeconstructiontypeid", "typeconstructiondesc"),
}

_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType(), "int": IntegerType()}


def struct_of(columns: list[tuple[str, str]]) -> StructType:
    return StructType([StructField(n, _TYPES[t], True) for n, t in columns])


PROPERTIES_SCHEMA = struct_of(PROPERTY_COLUMNS)
PREDICTIONS_SCHEMA = struct_of(PREDICTION_COLUMNS)


def lookup_schema(table: str) -> StructType:
    code, desc = LOOKUPS[table]
    return struct_of([(code, "int"), (desc, "string")])
