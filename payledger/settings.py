"""Payment tracking settings for a deployment."""

from dataclasses import dataclass

POLL_SECONDS = 600
BLOCK_SECONDS = 2

# Spark config keys that override the settings of any deployment opened in the session.
SPARK_CONF_KEYS = {
    "token": "spark.payledger.token",
    "namespace": "spark.payledger.namespace",
    "sender_prefix": "spark.payledger.senderPrefix",
    "safety_buffer": "spark.payledger.safetyBuffer",
}


@dataclass(frozen=True)
class Settings:
    """The rules that determine which transfers qualify as payments.

    Attributes:
        token: Address of the tracked token (case-insensitive).
        namespace: Dotted name of the registry entry whose direct children are the providers.
        sender_prefix: Full-name prefix of the registry entries whose accounts may pay providers.
        safety_buffer: Number of subsequent blocks required to confirm a block.
    """

    token: str = "0xf3b201a234cd75a8eba6e35cecacc4bc55b64d54"
    namespace: str = "grid.hub"
    sender_prefix: str = "grid-wallet."
    safety_buffer: int = 10

    def __post_init__(self) -> None:
        if self.safety_buffer < 0:
            raise ValueError("the safety buffer cannot be negative")
