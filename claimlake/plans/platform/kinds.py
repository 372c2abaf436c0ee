"""Event types sent by the platform."""

PROJECT_CREATED = "PROJECT_CREATED"
FILE_NAME_ADDED = "PROJECT_MFN_ADDED"
FILE_ADDED = "PROJECT_FILE_ADDED"
AUTO_LINK_FAILED = "PROJECT_AUTO_XA_LINKING_UNSUCCESSFUL"
POLICYHOLDER_INVITED = "POLICYHOLDER_INVITED"
POLICYHOLDER_JOINED = "POLICYHOLDER_JOINED"
TASK_ASSIGNED = "CUSTOM_TASK_ASSIGNED"
TASK_COMPLETED = "CUSTOM_TASK_COMPLETED"

PROJECT_KINDS = (PROJECT_CREATED, FILE_NAME_ADDED)
PROJECT_UPDATE_KINDS = (POLICYHOLDER_INVITED, POLICYHOLDER_JOINED, AUTO_LINK_FAILED)
TASK_KINDS = (TASK_ASSIGNED, TASK_COMPLETED)
VIDEO_KINDS = ("VIDEO_COLLABORATION_INVITE_SENT", "VIDEO_COLLABORATION_COMPLETED")
