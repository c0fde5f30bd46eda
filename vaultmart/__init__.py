"""vaultmart: a Spark retail warehouse.

Flat order extracts (Orders, Returns and Users sheets, one full snapshot per
extract) are staged, normalised into a star schema with ids that stay stable
from load to load, historised in a Data Vault (hubs, a link and satellites),
checked for key integrity and published as a current-state mart. Reports,
dashboard datasets and audits run over the mart as DataFrame jobs.
"""

__version__ = "0.1.0"
