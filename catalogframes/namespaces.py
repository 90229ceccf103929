"""IRIs of the vocabularies used by DCAT catalogs (RDF, DCAT, Dublin Core, FOAF, vCard, ...)."""

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
XSD = "http://www.w3.org/2001/XMLSchema#"
DCAT = "http://www.w3.org/ns/dcat#"
DCT = "http://purl.org/dc/terms/"
FOAF = "http://xmlns.com/foaf/0.1/"
VCARD = "http://www.w3.org/2006/vcard/ns#"
SCHEMA = "http://schema.org/"
HYDRA = "http://www.w3.org/ns/hydra/core#"
OWL = "http://www.w3.org/2002/07/owl#"
ADMS = "http://www.w3.org/ns/adms#"
SKOS = "http://www.w3.org/2004/02/skos/core#"
SKOSXL = "http://www.w3.org/2008/05/skos-xl#"
XML_NS = "http://www.w3.org/XML/1998/namespace"

EU_AUTHORITY = "http://publications.europa.eu/resource/authority/"
EU_THEME = EU_AUTHORITY + "data-theme/"
EU_FREQUENCY = EU_AUTHORITY + "frequency/"
EU_LANGUAGE = EU_AUTHORITY + "language/"
EU_FILE_TYPE = EU_AUTHORITY + "file-type/"
IANA_MEDIA_TYPES = "http://www.iana.org/assignments/media-types/"

# Theme namespaces: the deprecated Swiss prefix is rewritten to the current one.
THEME_DEPRECATED = "http://opendata.swiss/themes/"
THEME_SWISS = "http://dcat-ap.ch/vocabulary/themes/"

# Base of publisher URLs minted from the organization part of an identifier.
ORGANIZATION_BASE = "https://opendata.swiss/organization/"

# Legacy frequency alias that export never emits.
LEGACY_COMPLETELY_IRREGULAR = "http://purl.org/cld/freq/completelyIrregular"

RDF_TYPE = RDF + "type"
