"""Label mappings for payment codes and zones, used in reports."""

from starmill.functions.labels import CodeRange, LabelMapping

CARD_PAYMENT = 1
STANDARD_RATE = 1
AIRPORT_ZONES = (1, 50, 100)

# Payment codes recorded by the taxi meters.
PAYMENT_NAME = LabelMapping(
    [
        (0, "Unknown or Fraud"),
        (1, "Credit card"),
        (2, "Cash"),
        (3, "No charge (free ride)"),
        (4, "Dispute (payment issue)"),
        (5, "Account"),
        (6, "Prepaid"),
    ],
    default="Unknown",
)

# The four zone labels are assigned to zone ID ranges by convention and do not reflect actual geography.
ZONE_NAME = LabelMapping(
    [
        (CodeRange(1, 100), "Downtown Manhattan"),
        (CodeRange(101, 200), "Brooklyn Residential"),
        (CodeRange(201, 250), "Queens Commercial"),
        (CodeRange(251, 300), "Bronx Suburban"),
    ],
    default="Other Zone",
)
BOROUGH = LabelMapping(
    [
        (CodeRange(1, 100), "Manhattan"),
        (CodeRange(101, 200), "Brooklyn"),
        (CodeRange(201, 250), "Queens"),
        (CodeRange(251, 300), "Bronx"),
    ],
    default="Unknown",
)
SERVICE_ZONE = LabelMapping(
    [
        (AIRPORT_ZONES, "Airport"),
        (CodeRange(1, 100), "Business"),
        (CodeRange(101, 200), "Residential"),
        (CodeRange(201, 250), "Commercial"),
    ],
    default="Other",
)
AFFLUENCE = LabelMapping(
    [
        (CodeRange(1, 50), "High"),
        (CodeRange(51, 150), "Medium"),
        (CodeRange(151, 250), "Low"),
    ],
    default="Unknown",
)

ZONE_LABELS = {
    "zonename": ZONE_NAME,
    "borough": BOROUGH,
    "servicezone": SERVICE_ZONE,
    "affluencerating": AFFLUENCE,
}
