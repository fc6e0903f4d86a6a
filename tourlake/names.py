"""Column names and types of the stored tables. Names are in German to match the source feeds."""

from pyspark.sql.types import DecimalType

# Lineage columns, present in every layer.
INGESTION_DATE = "ingestion_date"
INPUT_FILE = "input_file"
CORRUPT_RECORD = "_corrupt_record"

# Trailing bronze columns shared by all three feeds. They hold raw, unparsed strings.
RAW_BOOKING_MONTH = "buchungsmonate"
RAW_TRAVEL_MONTH = "reisemonate"
RAW_PASSENGERS = "personenanzahl"
RAW_REVENUE = "erloeswert_tsd_eur_raw"

# Silver columns. Revenue is in thousands of euros, and negative revenue is a cancellation.
BOOKING_MONTH = "buchungsmonat"
TRAVEL_MONTH = "reisemonat"
PASSENGERS = "personenzahl"
REVENUE = "erloeswert_tsd_eur"

# Sales channels.
CHANNEL = "vertriebskanal"
PRODUCT = "produkttyp"
AIRLINE = "fluggesellschaft"
CHANNEL_LABELS = (CHANNEL, PRODUCT, AIRLINE)
FIGURE_KEY = (*CHANNEL_LABELS, BOOKING_MONTH, TRAVEL_MONTH)
CHANNEL_SERIES_KEY = (*CHANNEL_LABELS, TRAVEL_MONTH)

# Tour operators.
RAW_GROUP = "reiseveranstalter_konzern_ebene"
RAW_BRAND = "reiseveranstalter_marken_ebene"
GROUP = "rv_konzern"
BRAND = "rv_marke"

# Airport routes.
ROUTE_OPERATOR = "reiseveranstalter_x_trad_"
ORIGIN = "abflughafen"
DESTINATION = "zielflughafen"
ROUTE_PASSENGERS = "personenanzahl_num"

# Booking events and agencies.
EVENT_ID = "event_id"
BOOKING_ID = "booking_id"
EVENT_TYPE = "event_type"
EVENT_TIME = "event_time"
FARE = "tarif"
TRAVEL_DAY = "reisedatum"
AGENCY = "agenturnummer"
AGENCY_NAME = "agenturname"
HEAD_OFFICE = "zentrale"
BOOKING_SOURCE = "buchungsquelle"
EFFECTIVE_FROM = "gueltig_ab"
ENTRY_ID = "entry_id"

# Month-over-month fact table.
MOM_ABS = "erloeswert_mom_abs"
MOM_PCT = "erloeswert_mom_pct"
MOM_PREV_MISSING = "mom_prev_missing"
DATA_VERSION = "data_version"

PASSENGERS_TYPE = DecimalType(18, 2)
REVENUE_TYPE = DecimalType(18, 3)
PASSENGERS_TOTAL_TYPE = DecimalType(28, 2)
REVENUE_TOTAL_TYPE = DecimalType(28, 3)
