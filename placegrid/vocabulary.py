"""Default countries and categories. Jobs that use them also accept custom lists."""

# Tag values that identify a node as a point of interest (POI).
CATEGORIES = (
    "hospital",
    "pharmacy",
    "hotel",
    "hostel",
    "bar",
    "cafe",
    "pub",
    "nightclub",
    "restaurant",
    "parking",
)

# Lowercase names of the European countries that the store covers.
COUNTRIES = (
    "albania",
    "andorra",
    "austria",
    "belarus",
    "belgium",
    "bosnia and herzegovina",
    "bulgaria",
    "croatia",
    "czechia",
    "denmark",
    "estonia",
    "finland",
    "france",
    "germany",
    "greece",
    "hungary",
    "iceland",
    "ireland",
    "italy",
    "latvia",
    "liechtenstein",
    "lithuania",
    "luxembourg",
    "malta",
    "moldova",
    "monaco",
    "montenegro",
    "netherlands",
    "north macedonia",
    "norway",
    "poland",
    "portugal",
    "romania",
    "san marino",
    "serbia",
    "slovakia",
    "slovenia",
    "spain",
    "sweden",
    "switzerland",
    "ukraine",
    "united kingdom",
)

# Categories in the extended store, grouped by their required tag key.
KEYED_CATEGORIES = {
    "amenity": (
        "hospital",
        "pharmacy",
        "bar",
        "cafe",
        "pub",
        "nightclub",
        "restaurant",
        "parking",
        "place_of_worship",
    ),
    "tourism": ("hotel", "hostel", "museum", "attraction"),
}

# Categories grouped by traveller need.
CATEGORY_GROUPS = {
    "food": ("cafe", "restaurant"),
    "nightlife": ("bar", "pub", "nightclub"),
    "health": ("hospital", "pharmacy"),
    "lodging": ("hotel", "hostel"),
    "parking": ("parking",),
}

# Sentinel value that the viewer sends until the user selects a category.
NO_CATEGORY_PICKED = "everything"

# Key columns of a selection: all POIs of one category in one country. ``condition`` holds the category.
SELECTION = ("country", "condition")
