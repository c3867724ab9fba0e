"""Categorical values of the synthetic dataset, with their salts and percentages.

Changing a salt, a percentage or the order of labels changes the generated rows.
"""

from trunkline.functions.draws import CascadingChoice, WeightedChoice

# Customers: names, genders and locations.
FIRST_NAMES = WeightedChoice(
    1,
    {
        "John": 6,
        "Jane": 6,
        "Michael": 7,
        "Sarah": 6,
        "David": 6,
        "Emma": 6,
        "Robert": 7,
        "Lisa": 6,
        "James": 6,
        "Maria": 6,
        "William": 7,
        "Jennifer": 6,
        "Daniel": 6,
        "Jessica": 6,
        "Joseph": 7,
        "Ashley": 6,
    },
)
LAST_NAMES = WeightedChoice(
    2,
    {
        "Smith": 7,
        "Johnson": 6,
        "Williams": 7,
        "Brown": 7,
        "Jones": 6,
        "Garcia": 7,
        "Miller": 7,
        "Davis": 6,
        "Rodriguez": 7,
        "Martinez": 7,
        "Hernandez": 6,
        "Lopez": 7,
        "Wilson": 7,
        "Anderson": 6,
        "Thomas": 7,
    },
)
GENDERS = WeightedChoice(3, {"M": 48, "F": 48, "Other": 4})
STATES = WeightedChoice(
    4,
    {
        "CA": 7,
        "TX": 6,
        "FL": 7,
        "NY": 7,
        "PA": 6,
        "IL": 7,
        "OH": 7,
        "GA": 6,
        "NC": 7,
        "MI": 7,
        "NJ": 6,
        "VA": 7,
        "WA": 7,
        "AZ": 6,
        "MA": 7,
    },
)
CITIES = WeightedChoice(
    5,
    {
        "Los Angeles": 7,
        "Houston": 6,
        "Phoenix": 7,
        "San Antonio": 7,
        "San Diego": 6,
        "Dallas": 7,
        "San Jose": 7,
        "Austin": 6,
        "Jacksonville": 7,
        "Fort Worth": 7,
        "Columbus": 6,
        "Charlotte": 7,
        "Seattle": 7,
        "Denver": 6,
        "Boston": 7,
    },
)

# Accounts: plans, contracts, payment methods and line counts.
PLAN_TYPES = CascadingChoice(
    10, {"Basic": 25, "Standard": 60, "Premium": 85}, otherwise="Unlimited"
)
CONTRACT_TYPES = CascadingChoice(
    14, {"Month-to-Month": 50, "One Year": 80}, otherwise="Two Year"
)
ACCOUNT_PAYMENT_METHODS = CascadingChoice(
    17,
    {"Credit Card": 40, "Bank Transfer": 70, "Electronic Check": 90},
    otherwise="Mailed Check",
)
LINE_COUNTS = CascadingChoice(26, {1: 40, 2: 70, 3: 85, 4: 95}, otherwise=5)

# Support tickets: types, priorities and statuses.
TICKET_TYPES = WeightedChoice(
    1,
    {
        "Technical Issue": 12,
        "Billing Question": 13,
        "Service Outage": 12,
        "Plan Change Request": 13,
        "Device Support": 12,
        "Network Quality": 13,
        "Account Access": 12,
        "Feature Request": 13,
    },
)
TICKET_PRIORITIES = WeightedChoice(
    2, {"Low": 25, "Medium": 25, "High": 25, "Critical": 25}
)
TICKET_STATUSES = WeightedChoice(
    3, {"Open": 25, "In Progress": 25, "Resolved": 25, "Closed": 25}
)

# Payments: payment methods.
PAYMENT_METHODS = WeightedChoice(
    5, {"Credit Card": 40, "Bank Transfer": 30, "Electronic Check": 30}
)

# Churn labels: churn reasons.
CHURN_REASONS = CascadingChoice(
    72,
    {
        "Competitor Offer": 14,
        "Price Too High": 29,
        "Poor Service Quality": 43,
        "Moved to Different Area": 57,
        "Dissatisfied with Support": 71,
        "Found Better Plan": 86,
    },
    otherwise="Network Issues",
)
