"""Declared schemas of the dimension tables, landing tables and messages.

Field names keep the French names used on the topics and in the operational
database, because they are the contract with producers and consumers.
"""

from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DateType, DecimalType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType, TimestampType,
)

MONEY = DecimalType(10, 2)
TOTAL = DecimalType(18, 2)
EPOCH = DecimalType(16, 6)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LINE = _s(("produit_id", LongType()), ("quantite", IntegerType()), ("prix_unitaire", MONEY))
METADATA = _s(("source", StringType()), ("timestamp", EPOCH))

MAGASIN = _s(("magasin_id", LongType()), ("nom", StringType()), ("adresse", StringType()),
             ("ville", StringType()), ("code_postal", StringType()), ("region", StringType()))
PRODUIT = _s(("produit_id", LongType()), ("nom", StringType()), ("categorie", StringType()),
             ("prix", MONEY), ("stock", IntegerType()))
CLIENT = _s(("client_id", LongType()), ("nom", StringType()), ("prenom", StringType()),
            ("email", StringType()), ("date_naissance", DateType()), ("sexe", StringType()),
            ("ville", StringType()), ("date_inscription", TimestampNTZType()))
CAPTEUR = _s(("capteur_id", LongType()), ("type_capteur", StringType()),
             ("emplacement", StringType()))
CAMERA = _s(("camera_id", LongType()), ("magasin_id", LongType()))

# Purchase record as sent on topic ``transactions``.
PURCHASE_MESSAGE = _s(("client_id", LongType()), ("magasin_id", LongType()),
                      ("date_achat", StringType()), ("montant_total", TOTAL),
                      ("mode_paiement", StringType()), ("details", ArrayType(LINE)),
                      ("metadata", METADATA))

# Landed purchase records: the message key, the decoded value and the receipt time.
ACHAT = StructType([StructField("cle", StringType(), True)] + PURCHASE_MESSAGE.fields
                   + [StructField("recu_le", TimestampType(), True)])

MESSAGES_CAPTEURS = _s(("topic", StringType()), ("kafka_partition", IntegerType()),
                       ("kafka_offset", LongType()), ("horodatage", TimestampType()),
                       ("valeur", StringType()))
CONTACTS = _s(("client_id", LongType()), ("email", StringType()), ("name", StringType()),
              ("lot_id", LongType()), ("ecrit_le", TimestampType()))
ENVOIS = _s(("instance_id", LongType()), ("topic", StringType()), ("envoye_le", TimestampType()),
            ("statut", StringType()), ("latence_ms", IntegerType()),
            ("demarre_le", TimestampType()))

# Contact row as the contact topic and the contact table carry it.
CONTACT_ROW = _s(("client_id", LongType()), ("email", StringType()), ("name", StringType()))

STOCK_MESSAGE = _s(("type", StringType()), ("capteur_id", LongType()), ("produit_id", LongType()),
                   ("magasin_id", LongType()), ("niveau_stock", IntegerType()),
                   ("timestamp", StringType()), ("metadata", METADATA))
FOOTFALL_MESSAGE = _s(("type", StringType()), ("camera_id", LongType()),
                      ("nombre_clients", IntegerType()), ("timestamp", StringType()),
                      ("metadata", METADATA))

# One row per message for any message sink.
MESSAGE = StructType([StructField("topic", StringType(), False),
                      StructField("key", BinaryType(), True),
                      StructField("value", BinaryType(), True)])

TICKS = StructType([StructField("tick_id", LongType(), False),
                    StructField("at", TimestampType(), True)])

# Typed sensor events after parsing (both topics share one layout).
SENSOR_EVENT = _s(("topic", StringType()), ("kafka_partition", IntegerType()),
                  ("kafka_offset", LongType()), ("horodatage", TimestampType()),
                  ("event_type", StringType()), ("capteur_id", LongType()),
                  ("produit_id", LongType()), ("magasin_id", LongType()),
                  ("niveau_stock", IntegerType()), ("camera_id", LongType()),
                  ("nombre_clients", IntegerType()), ("event_at", TimestampType()),
                  ("sent_epoch", EPOCH))

DECLARED = {
    "magasin": MAGASIN,
    "produit": PRODUIT,
    "client": CLIENT,
    "capteur": CAPTEUR,
    "camera": CAMERA,
    "achat": ACHAT,
    "messages_capteurs": MESSAGES_CAPTEURS,
    "contacts": CONTACTS,
    "envois": ENVOIS,
}

DIMENSIONS = ("magasin", "produit", "client", "capteur", "camera")

__all__ = [name for name in dir() if name.isupper()] + ["BooleanType"]
