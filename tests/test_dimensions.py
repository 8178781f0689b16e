"""Tests for dimension column layout, foreign key resolution and build dependencies."""

import random
from graphlib import CycleError

import pytest

from starmart.operators.flatten import Snowflake
from starmart.reports.star import SOURCE_MODEL


def test_lookup_order_is_inferred_keys_then_dates_then_declared_keys():
    keys = [
        name for name in SOURCE_MODEL.columns("OrderDetail") if name.endswith("Key")
    ]
    assert [name.removesuffix("Key") for name in keys] == [
        *("OrderDetail", "Order", "Product", "Customer", "Employee", "Supplier"),
        *("OrderDate", "RequiredDate", "ShippedDate", "Shipper"),
    ]


def test_column_name_collisions_are_case_insensitive():
    model = Snowflake({"Pet": ["Id", "name", "OwnerId"], "Owner": ["Id", "Name"]})
    assert model.columns("Pet")[2:] == ["Petname", "OwnerId", "OwnerKey", "OwnerName"]


def test_four_way_column_collision_is_resolved_with_table_prefixes():
    parents = {name: ["Id", "City"] for name in ("Owner", "Vet", "Breeder")}
    model = Snowflake(
        {"Pet": ["Id", "City", "OwnerId", "VetId", "BreederId"], **parents}
    )
    city_columns = [name for name in model.columns("Pet") if name.endswith("City")]
    assert city_columns == ["PetCity", "OwnerCity", "VetCity", "BreederCity"]


def test_rejects_unresolvable_column_collision():
    with pytest.raises(ValueError, match="petid"):
        Snowflake({"Pet": ["Id", "PetId"]})


def test_inherited_columns_exist_in_parents_for_random_schemas():
    rng, tables = random.Random(0), "ABCDE"
    for _ in range(300):
        columns = {}
        for position, table in enumerate(tables):
            choices = [
                "Name",
                "StartDate",
                *(f"{parent}Id" for parent in tables[position + 1 :]),
            ]
            columns[table] = [
                "Id",
                *rng.sample(choices, rng.randrange(len(choices) + 1)),
            ]
        model = Snowflake(columns)
        _, inherited_columns = model.inputs("A", model.columns("A"))
        assert all(
            set(names) <= set(model.columns(parent))
            for parent, names in inherited_columns.items()
        )


def test_unresolved_and_self_referencing_foreign_keys_are_not_joined():
    model = Snowflake({"Pet": ["Id", "ChipId", "Mother"]}, declared={"Mother": "Pet"})
    assert model.columns("Pet") == ["PetKey", "PetId", "ChipId", "Mother"]


def test_foreign_key_renamed_by_earlier_collision_is_not_joined():
    tables = {"Owner": ["Id", "CityId"], "City": ["Id", "Name"]}
    owner_first = Snowflake({"Pet": ["Id", "OwnerId", "CityId"], **tables})
    city_first = Snowflake({"Pet": ["Id", "CityId", "OwnerId"], **tables})
    assert owner_first.parents("Pet") == [
        "Owner"
    ] and "CityKey" not in owner_first.columns("Pet")
    assert (
        city_first.parents("Pet") == ["City", "Owner"]
        and city_first.columns("Pet").count("CityKey") == 1
    )


def test_declared_foreign_key_requires_referenced_table():
    with pytest.raises(ValueError, match="Shipper"):
        Snowflake({"Order": ["Id", "ShipVia"]})


def test_rejects_cyclic_foreign_keys():
    with pytest.raises(CycleError):
        Snowflake({"Hen": ["Id", "EggId"], "Egg": ["Id", "HenId"]}).build_order(["Hen"])


def test_reads_only_parents_needed_for_requested_columns():
    own_columns, inherited_columns = SOURCE_MODEL.inputs(
        "OrderDetail", ["Quantity", "SupplierCompanyName"]
    )
    assert own_columns == ["Id", "ProductId", "Quantity"]
    assert inherited_columns == {"Product": ["ProductId", "CompanyName"]}
