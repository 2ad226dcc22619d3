"""Settings for the game and the two source sites. Update them when a set is released or a site moves."""

from dataclasses import dataclass

# Regular set codes, oldest first. The promotional set is not part of the release order.
RELEASE_ORDER = ("A1", "A1a", "A2", "A2a", "A2b", "A3", "A3a")
PROMO_SET = "P-A"

# A card is a creature if its type starts with this prefix.
CREATURE_TYPE_PREFIX = "Pok"

# Sentinel value for a player with no placing.
UNPLACED = "-1"


@dataclass(frozen=True)
class Sites:
    """Crawl configuration: the tournament site's seed URL, the card site's base URL and the sets to collect."""

    first_list_url: str = "/tournaments/completed?time=all"
    card_site: str = "https://cards.example"
    # Codes of the sets to collect, in catalog insertion order.
    collected_sets: tuple[str, ...] = (
        "A3a",
        "A3",
        "A2b",
        "A2a",
        "A2",
        "A1a",
        "A1",
        "P-A",
    )
    # Whether standings escape the player "nul" as "_nul_". Pairings never do, so those results then join to no deck.
    escape_nul: bool = True

    @property
    def set_paths(self) -> list[str]:
        """Paths of the collected sets' pages, in catalog order."""
        return [f"/cards/{code}" for code in self.collected_sets]

    @property
    def card_link_marker(self) -> str:
        """Substring that identifies card links in a decklist."""
        return self.card_site.split("://")[-1] + "/cards/"


DEFAULT_SITES = Sites()
