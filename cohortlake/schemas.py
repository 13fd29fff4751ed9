"""Wire (NDJSON) and Bronze schemas of the five modelled FHIR resource types.

Wire schemas are what `from_json` reads from a resource line; Bronze schemas
are the analytics shape that the Silver build consumes (for example
`subject.reference` gains `patientId`, and `valueQuantity` becomes
`value.quantity`). Explicit schemas avoid an inference scan and keep fields
that are absent from one batch.
"""

from __future__ import annotations

CODING = "struct<system:string,code:string,display:string>"
CC = f"struct<coding:array<{CODING}>,text:string>"
META_WIRE = "struct<versionId:string,lastUpdated:string>"
META = "struct<versionId:string,lastUpdated:timestamp>"
REFERENCE_WIRE = "struct<reference:string>"
SUBJECT = "struct<reference:string,patientId:string>"
QUANTITY_WIRE = "struct<value:double,unit:string>"

# Envelope fields every resource line carries.
ENVELOPE_WIRE = f"struct<resourceType:string,id:string,meta:{META_WIRE}>"

PATIENT_WIRE = f"struct<id:string,meta:{META_WIRE},active:boolean,gender:string,birthDate:string>"
ENCOUNTER_WIRE = (
    f"struct<id:string,meta:{META_WIRE},status:string,class:struct<system:string,code:string>,"
    f"subject:{REFERENCE_WIRE},period:struct<start:string,end:string>>"
)
CONDITION_WIRE = (
    f"struct<id:string,meta:{META_WIRE},clinicalStatus:{CC},subject:{REFERENCE_WIRE},"
    f"onsetDateTime:string,recordedDate:string,code:{CC}>"
)
OBSERVATION_WIRE = (
    f"struct<id:string,meta:{META_WIRE},status:string,code:{CC},subject:{REFERENCE_WIRE},"
    f"effectiveDateTime:string,valueQuantity:{QUANTITY_WIRE},valueString:string,"
    f"component:array<struct<code:{CC},valueQuantity:{QUANTITY_WIRE}>>>"
)
MEDICATION_REQUEST_WIRE = (
    f"struct<id:string,meta:{META_WIRE},status:string,intent:string,subject:{REFERENCE_WIRE},"
    f"authoredOn:string,medicationCodeableConcept:{CC},medicationReference:{REFERENCE_WIRE}>"
)

PATIENT = f"id string, meta {META}, active boolean, gender string, birthDate string"
ENCOUNTER = (
    f"id string, meta {META}, status string, class struct<system:string,code:string>, "
    f"subject {SUBJECT}, period struct<start:string,end:string>"
)
CONDITION = (
    f"id string, meta {META}, clinicalStatus string, subject {SUBJECT}, "
    f"onset struct<dateTime:string>, recordedDate string, code {CC}"
)
OBSERVATION = (
    f"id string, meta {META}, status string, code {CC}, subject {SUBJECT}, "
    f"effective struct<dateTime:string>, "
    f"value struct<quantity:struct<value:double,unit:string>,string:string>, "
    f"component array<struct<code:{CC},value:struct<quantity:struct<value:double,unit:string>>>>"
)
MEDICATION_REQUEST = (
    f"id string, meta {META}, status string, intent string, subject {SUBJECT}, authoredOn string, "
    f"medication struct<codeableConcept:{CC},reference:struct<reference:string>>"
)

BRONZE_SCHEMAS = {
    "Patient": PATIENT,
    "Encounter": ENCOUNTER,
    "Condition": CONDITION,
    "Observation": OBSERVATION,
    "MedicationRequest": MEDICATION_REQUEST,
}

# Bronze table name of each modelled resource type.
BRONZE_TABLES = {
    "Patient": "fhir_patient",
    "Encounter": "fhir_encounter",
    "Condition": "fhir_condition",
    "Observation": "fhir_observation",
    "MedicationRequest": "fhir_medication_request",
}
