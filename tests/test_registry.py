"""Tests for provider and sender lookups in the name registry."""

import pytest

from payledger.errors import NamespaceNotFound
from payledger.operators.registry import resolve_namespace
from payledger.sources.schemas import ENTRIES
from tests.rows import address, entry, make_df, hash_of, make_note, values
from tests.small_market import ENTRY_ROWS, NOTE_ROWS, registry


@pytest.mark.parametrize("path", ["hub", "grid.node", "too-deep.alpha.grid.hub"])
def test_resolves_namespace_at_any_depth(spark, path):
    assert resolve_namespace(make_df(spark, ENTRIES, ENTRY_ROWS), path) == hash_of(path)


@pytest.mark.parametrize(
    ("path", "missing"), [("grid.lab", "lab"), ("alpha.Grid.hub", "Grid.hub")]
)
def test_error_reports_missing_namespace_level(spark, path, missing):
    with pytest.raises(NamespaceNotFound, match=f"'{missing}'"):
        resolve_namespace(make_df(spark, ENTRIES, ENTRY_ROWS), path)


def test_namespace_resolution_ignores_same_name_under_wrong_parent(spark):
    spoofed_entry = entry("grid.hub", namehash="0x00", parent_hash=hash_of("node"))
    entries = make_df(spark, ENTRIES, [spoofed_entry, *ENTRY_ROWS])
    assert resolve_namespace(entries, "grid.hub") == hash_of("grid.hub")


def test_providers_fan_out_on_distinct_notes_but_not_duplicates(spark):
    extra_notes = [
        make_note("alpha.grid.hub", "~wallet", address("alpha")),
        make_note("beta.grid.hub", "~provider-id", ""),
    ]
    providers = registry(spark, notes=NOTE_ROWS + extra_notes).providers
    assert values(
        providers, "provider_entry_name", "provider_id", "wallet_address"
    ) == [
        ("alpha.grid.hub", "alpha.node", address("alpha")),
        ("beta.grid.hub", "", address("shared")),
        ("beta.grid.hub", "beta.node", address("shared")),
        ("gamma.grid.hub", "gamma.node", address("shared")),
        ("idle.grid.hub", "idle.node", address("idle")),
    ]


def test_senders_are_filtered_by_name_prefix(spark):
    assert values(registry(spark).senders, "from_name", "from_address") == [
        ("grid-wallet.ann.node", address("ann")),
        ("grid-wallet.bob.node", address("bob")),
    ]
    assert registry(spark, sender_prefix="").senders.count() == 3
